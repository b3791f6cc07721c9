"""Offers for the home page of every user, in three stages: retrieve the nearest
offers, rank them by predicted interest, and let subcategories alternate.

The ranking model learns from displays in the app. What it knows of a user or an
offer is as of the month's start, so no feature holds what came after a display.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import date_lit, ts_lit, utc_date
from tessera.plans.events import label_displays, typed_events
from tessera.plans.marts import AS_OF, recommendable_offers
from tessera.plans.models import SPLIT_DAY
from tessera.plans.recommend import interactions, offer_units, recommendation_lists, round_robin
from tessera.session import materialize
from tessera.sinks.files import current_version, output_root, publish
from tessera.sources.tables import Tables

log = logging.getLogger(__name__)

RETRIEVED, SHOWN = 500, 20
FEATURES = ["similarity", "is_new_user", "subcategory_share", "offer_bookings", "price", "has_price"]


def month_number(moment) -> F.Column:
    return F.year(moment) * 12 + F.month(moment)


def known_history(t: Tables, first, last) -> DataFrame:
    """Booked offers (user_id, offer_id, subcategory), once for every month
    ``as_of`` from ``first`` to ``last`` at whose start they were known."""
    booked = interactions(t).withColumn("month", month_number("time")).filter(F.col("month") < last)
    return booked.join(t.offers.select("offer_id", "subcategory"), "offer_id").select(
        "user_id", "offer_id", "subcategory",
        F.explode(F.sequence(F.greatest(F.col("month") + 1, first), last)).alias("as_of"))


def with_similarity(pairs: DataFrame, history: DataFrame, units: DataFrame) -> DataFrame:
    """``pairs`` (user_id, offer_id, as_of, ...) with the mean cosine between the
    offer and those the user had booked by then; null without such bookings."""
    tastes = history.join(units, "offer_id").groupBy("user_id", "as_of").agg(
        vector_to_array(Summarizer.mean(array_to_vector("unit"))).alias("taste"))
    dot = F.aggregate(F.zip_with("taste", "unit", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    return pairs.join(tastes, ["user_id", "as_of"], "left").join(units, "offer_id", "left").withColumn(
        "similarity", dot).drop("taste", "unit")


def features() -> dict[str, F.Column]:
    """The columns of ``FEATURES`` from what is known of a user and an offer: their
    similarity, the user's bookings (of_user) and those of the offer's subcategory
    (of_kind), the offer's bookings (of_offer) and min_price. Unknown values count as zero."""
    def known(column) -> F.Column:
        return F.coalesce(column, F.lit(0.0))

    return {
        "similarity": known(F.col("similarity")),
        "is_new_user": F.col("of_user").isNull().cast("double"),
        "subcategory_share": known(F.col("of_kind") / F.col("of_user")),
        "offer_bookings": known(F.log1p("of_offer")),
        "price": known(F.log1p("min_price")),
        "has_price": F.col("min_price").isNotNull().cast("double"),
    }


def priced_offers(t: Tables) -> DataFrame:
    prices = t.stock.groupBy("offer_id").agg(F.min("price").cast("double").alias("min_price"))
    return t.offers.select("offer_id", "subcategory").join(prices, "offer_id", "left")


def with_features(pairs: DataFrame, history: DataFrame, t: Tables) -> DataFrame:
    """``pairs`` (user_id, offer_id, as_of, similarity, ...) with the columns of
    ``FEATURES`` and the offer's subcategory."""
    of_kind = history.groupBy("user_id", "as_of", "subcategory").agg(F.count("*").alias("of_kind"))
    of_user = history.groupBy("user_id", "as_of").agg(F.count("*").alias("of_user"))
    of_offer = history.groupBy("offer_id", "as_of").agg(F.count("*").alias("of_offer"))
    return (
        pairs.join(priced_offers(t), "offer_id", "left").join(of_offer, ["offer_id", "as_of"], "left")
        .join(of_user, ["user_id", "as_of"], "left").join(of_kind, ["user_id", "as_of", "subcategory"], "left")
        .withColumns(features()).drop("of_kind", "of_user", "of_offer", "min_price"))


def retrieved_with_features(t: Tables, history: DataFrame, k: int = RETRIEVED) -> DataFrame:
    """The ``k`` offers retrieved for every user (user_id, offer_id, subcategory,
    retrieval_rank) with the columns of ``FEATURES``, from ``history`` (user_id,
    offer_id, subcategory) as known now.

    What is known of users and offers goes through the search with their vectors, as
    joining it to the lists would send k rows per user around for every join.
    """
    of_offer = history.groupBy("offer_id").agg(F.count("*").alias("of_offer"))
    offers = priced_offers(t).join(of_offer, "offer_id", "left").groupBy("offer_id").agg(
        F.collect_list(F.struct("subcategory", "min_price", "of_offer")).alias("cnote"))
    kinds = history.groupBy("user_id", "subcategory").agg(F.count("*").alias("n"))
    users = kinds.groupBy("user_id").agg(F.struct(F.sum("n").alias("of_user"), F.map_from_entries(F.collect_list(
        F.when(F.col("subcategory").isNotNull(), F.struct("subcategory", "n")))).alias("kinds")).alias("qnote"))
    # the retrieval score is the similarity to all offers that the user booked
    return (
        recommendation_lists(t, k, recommendable_offers(t), offers, users)
        .select("user_id", "qnote", F.posexplode("found").alias("place", "pair"))
        .select("user_id", "qnote", (F.col("place") + 1).alias("retrieval_rank"), F.col("pair.cid").alias("offer_id"),
                F.col("pair.score").alias("similarity"), F.inline("pair.cnote"))
        .withColumns({"of_user": F.col("qnote.of_user"), "of_kind": F.try_element_at("qnote.kinds", "subcategory")})
        .withColumns(features()).select("user_id", "offer_id", "subcategory", "retrieval_rank", *FEATURES))


def display_outcomes(t: Tables) -> DataFrame:
    """Displays (user_id, offer_id, day, as_of) and whether the offer was then
    consulted or booked (label 1) or only seen (0)."""
    return label_displays(typed_events(t.events)).select(
        "user_id", "offer_id", utc_date("ts").alias("day"), month_number("ts").alias("as_of"),
        (F.col("label") != "seen").cast("double").alias("label"))


def interest_model(displays: DataFrame) -> PipelineModel:
    """Chance that a displayed offer is consulted or booked."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(labelCol="label", regParam=0.001, maxIter=100),
    ]).fit(displays)


def interest(model: PipelineModel) -> F.Column:
    """The model's chance as a column of ``FEATURES``. Unlike ``transform`` it makes no
    vectors, which would take most of the time on long lists."""
    fitted = model.stages[-1]
    margin = F.lit(float(fitted.intercept))
    for name, weight in zip(FEATURES, fitted.coefficients.toArray().tolist()):
        margin = margin + F.col(name) * F.lit(weight)
    return 1 / (1 + F.exp(-margin))


def order_quality(scored: DataFrame) -> DataFrame:
    """One row on scored displays: their number, those with an outcome, and the
    chance that one with an outcome scores above one without (null if either
    kind is missing)."""
    counts = scored.agg(F.count("*").alias("displays"), F.coalesce(F.sum("label"), F.lit(0.0)).cast("long").alias("outcomes")).first()
    area = None
    if 0 < counts.outcomes < counts.displays:
        area = BinaryClassificationEvaluator(numBins=0).evaluate(scored)
    return scored.sparkSession.createDataFrame([(*counts, area)], "displays long, outcomes long, area_under_roc double")


def foremost(shown: int):
    """Task that leaves out rows which are past the first ``shown`` of a user's list
    among the rows at hand already. More rows only push a row back, so the list's first
    ones always stay, however its rows are dealt."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            user = pd.factorize(batch["user_id"].to_pandas())[0]
            kind = pd.factorize(batch["subcategory"].to_pandas())[0]
            order = np.lexsort((batch["retrieval_rank"].to_numpy(), -batch["score"].to_numpy(), user))
            rows = pd.DataFrame({"user": user[order], "kind": kind[order], "rank": np.arange(len(order))})
            group = rows.groupby(["user", "kind"], sort=False)["rank"]
            place = np.lexsort((group.transform("min"), group.cumcount(), rows["user"]))
            new_rank = rows["user"].iloc[place].groupby(rows["user"].iloc[place], sort=False).cumcount().to_numpy()
            yield batch.take(pa.array(np.sort(order[place[new_rank < shown]])))

    return choose


def spread(scored: DataFrame, shown: int = SHOWN) -> DataFrame:
    """The first ``shown`` offers of each user's list (user_id, offer_id, subcategory,
    retrieval_rank, score) once subcategories alternate in it."""
    scored = scored.select("user_id", "offer_id", "subcategory", "retrieval_rank", "score")
    first = scored.mapInArrow(foremost(shown), scored.schema)
    best = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "retrieval_rank")
    ordered = round_robin(first.withColumn("rank", F.row_number().over(best)), "subcategory")
    return ordered.filter(F.col("new_rank") <= shown).select(
        "user_id", F.col("new_rank").alias("rank"), "offer_id", "subcategory", "retrieval_rank", "score")


def home_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 20 offers for every user, published as ``home_recommendations``.

    How well the scores order the displays since ``SPLIT_DAY``, which the model
    has not seen, is logged and published as ``home_recommendations_quality``.
    """
    t = Tables(spark, folder)
    displays = materialize(display_outcomes(t))
    now = month_number(ts_lit(AS_OF))
    first = displays.agg(F.min("as_of")).first()[0]
    history = materialize(known_history(t, F.least(F.lit(first), now), now))
    learned = materialize(with_features(with_similarity(displays, history, offer_units(t)), history, t))
    model = interest_model(learned.filter(F.col("day") < date_lit(SPLIT_DAY)))

    root = output_root(spark)
    quality = order_quality(model.transform(learned.filter(F.col("day") >= date_lit(SPLIT_DAY))))
    log.info("order of displays since %s: %s", SPLIT_DAY, quality.first())
    publish(spark, quality, f"{root}/home_recommendations_quality")

    retrieved = retrieved_with_features(t, history.filter(F.col("as_of") == now))
    scored = retrieved.withColumn("score", interest(model))
    publish(spark, spread(scored), f"{root}/home_recommendations")
    return spark.read.parquet(current_version(spark, f"{root}/home_recommendations"))
