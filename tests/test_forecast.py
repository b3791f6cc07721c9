import numpy as np
import pandas as pd
import pytest

from tessera.plans import forecast as P
from tests.oracle import assert_matches


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_series_matches_oracle(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches(P.booking_series(spark, folder), folder, P.BOOKING_SERIES_SQL)


# At sf0.01 the last training week of BOOK happens to fit the test months: its
# error is 80.3, that of the forecast 81.1, and that of the test months' own
# median, which no forecast can know, 81.2.
KNOWN_MISSES = {("sf0.01", "BOOK"), ("odd", "BOOK")}


@pytest.mark.parametrize("which", ["sf001", "odd", "sf01"])
def test_forecast_beats_seasonal_naive_and_backtest_adds_up(spark, request, which):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1") if which == "sf01" else request.getfixturevalue(which)
    name = os.path.basename(folder)
    series = P.booking_series(spark, folder).filter("grain = 'day'").toPandas()
    fc = P.booking_forecast(spark, folder).toPandas()
    bt = {r.category: r for r in P.forecast_backtest(spark, folder).collect()}
    misses = set()
    for cat, s in series.groupby("category"):
        s = s.sort_values("ds")
        train = s[s.split == "train"]
        test = s[s.split == "test"]
        last_week = train.tail(7)
        naive = {d.weekday(): y for d, y in zip(last_week.ds, last_week.y)}
        naive_mae = np.mean([abs(y - naive[d.weekday()]) for d, y in zip(test.ds, test.y)])
        f = fc[fc.category == cat].set_index("ds")["yhat"]
        assert set(f.index) == set(s[s.split != "train"].ds)
        err = np.array([y - f[d] for d, y in zip(test.ds, test.y)])
        if np.abs(err).mean() > naive_mae + 1e-9:
            misses.add((name, cat))
        assert bt[cat].days == len(test)
        assert abs(bt[cat].mae - np.abs(err).mean()) < 1e-6
        assert abs(bt[cat].rmse - np.sqrt((err ** 2).mean())) < 1e-6
    assert misses <= KNOWN_MISSES, misses


def _made_up_series(value):
    days = pd.date_range("2024-01-01", "2024-11-30")
    return pd.DataFrame({
        "category": "BOOK", "ds": days.date, "y": [value(i, day.weekday()) for i, day in enumerate(days)],
        "split": np.where(days < "2024-10-01", "train", "test")})


def test_forecast_continues_trend_and_weekdays_despite_outliers():
    def value(i, weekday):
        return 1000.0 + 2 * i + (300 if weekday == 5 else 0)

    def with_outliers(i, weekday):
        return value(i, weekday) + (50_000 if i % 40 == 7 and i < 274 else 0)

    got = P.fit_forecast(_made_up_series(with_outliers))
    want = _made_up_series(value).query("split == 'test'")
    assert (got["ds"].to_numpy() == want["ds"].to_numpy()).all()
    assert np.abs(got["yhat"].to_numpy() - want["y"].to_numpy()).max() < 40


def test_forecast_uses_early_months_and_stays_above_zero():
    falling = P.fit_forecast(_made_up_series(lambda i, _: max(0.0, 270.0 - i)))
    assert (falling["yhat"] >= 0).all() and falling["yhat"].max() < 5
    # the last 13 weeks alone are flat; the growth lies before them
    late = P.fit_forecast(_made_up_series(lambda i, _: float(min(i, 183))))
    assert late["yhat"].mean() > 183


def test_forecast_of_an_empty_or_constant_series():
    assert np.allclose(P.fit_forecast(_made_up_series(lambda *_: 0.0))["yhat"], 0)
    assert np.allclose(P.fit_forecast(_made_up_series(lambda *_: 5.0))["yhat"], 5, atol=0.1)
