from tessera.plans import bookings, build, loads, marts
from tessera.plans.build import TableJob
from tessera.sinks.files import current_version, list_folders
from tests.oracle import duck

SQL = {
    "native_event_daily_load": loads.NATIVE_EVENT_DAILY_LOAD_SQL,
    "booking_mart_build": marts.BOOKING_MART_BUILD_SQL,
    "user_credit_usage": bookings.USER_CREDIT_USAGE_SQL,
    "venue_revenue": bookings.VENUE_REVENUE_SQL,
}


def test_report_agrees_with_sql(spark, odd):
    report = {r.table_name: r for r in build.warehouse_daily_build(spark, odd).collect()}
    assert report.keys() == build.WAREHOUSE.keys()
    for name, r in report.items():
        waits = any(report[other].status != "built" for other in build.WAREHOUSE[name].after)
        assert (r.status == "skipped") == waits
        if name in SQL and not waits:
            job = build.WAREHOUSE[name]
            checked = duck(odd, f"""
                SELECT count(*) AS n, count(*) FILTER (WHERE copies > 1 OR {job.key[0]} IS NULL OR {job.never}) AS bad
                FROM (SELECT *, count(*) OVER (PARTITION BY {', '.join(job.key)}) AS copies FROM ({SQL[name]}))""")
            assert (r.rows, r.violations) == (checked.n[0], checked.bad[0]), name


def test_nothing_is_built_on_a_failed_table(spark, scratch):
    rows = {"good": [(1, 5), (2, 6)], "bad": [(1, 5), (1, 6), (None, 7), (3, -1)]}

    def job(kind, *after):
        return TableJob(lambda spark, folder: spark.createDataFrame(rows[kind], "id int, v int"), ("id",), after, "v < 0")

    def run(**jobs):
        return {r[0]: tuple(r[1:]) for r in build.build_tables(spark, "", f"{scratch}/w", jobs).collect()}

    assert run(last=job("good", "middle"), middle=job("good", "first"), first=job("good")) == dict.fromkeys(
        ("first", "middle", "last"), ("built", 2, 0))
    before = {name: current_version(spark, f"{scratch}/w/{name}") for name in ("first", "middle", "last")}
    again = run(first=job("bad"), middle=job("good", "first"), last=job("good", "middle"), other=job("good"))
    assert again == {"first": ("failed", 4, 4), "middle": ("skipped", None, None), "last": ("skipped", None, None),
                     "other": ("built", 2, 0)}
    assert {name: current_version(spark, f"{scratch}/w/{name}") for name in before} == before
    assert len(list_folders(spark, f"{scratch}/w/middle")) == 1
