"""Typed readers for the marketplace tables.

Every table is read with a declared schema, so a drifting file fails loudly
instead of silently changing types, and Parquet column pruning and filter
pushdown still apply to whatever columns a job selects afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARAMS_TYPE = (
    "array<struct<key: string, value: struct<string_value: string, int_value: bigint>>>"
)

SCHEMAS: dict[str, str] = {
    "users": (
        "user_id bigint, birth_date date, role string, is_active boolean, "
        "department string, region string, postal_code string, lon double, lat double, "
        "created_at timestamp, suspension_reason string"
    ),
    "deposits": (
        "deposit_id bigint, user_id bigint, kind string, amount decimal(18,2), "
        "created timestamp, expires timestamp, source string, recredit_amount decimal(18,2)"
    ),
    "venues": (
        "venue_id bigint, seller_id bigint, name string, department string, region string, "
        "lon double, lat double, venue_type string, is_open boolean, "
        "is_seller_validated boolean, created_at timestamp"
    ),
    "offers": (
        "offer_id bigint, venue_id bigint, product_id bigint, name string, description string, "
        "category string, subcategory string, is_digital boolean, ean string, extra string, "
        "validation string, is_active boolean, has_image boolean, created_at timestamp, "
        "updated_at timestamp"
    ),
    "stock": (
        "stock_id bigint, offer_id bigint, price decimal(18,2), quantity int, starts timestamp, "
        "booking_limit timestamp, is_deleted boolean, updated_at timestamp"
    ),
    "bookings": (
        "booking_id bigint, user_id bigint, deposit_id bigint, stock_id bigint, created timestamp, "
        "used date, cancelled_at timestamp, price decimal(18,2), quantity int, status string, "
        "is_used boolean, is_cancelled boolean, cancellation_reason string"
    ),
    "app_events": (
        "event_id bigint, ts timestamp, ingested_at timestamp, user_id bigint, session_id string, "
        f"name string, platform string, app_version string, params {PARAMS_TYPE}"
    ),
    "survey_answers": (
        "user_id string, submitted_at timestamp, "
        "answers array<struct<question_id: string, answer_ids: array<string>>>, "
        "rating int, survey_kind string"
    ),
    "offer_vectors": (
        "offer_id bigint, vector array<float>, model_version string, content_hash string"
    ),
    "offer_snapshots": (
        "offer_id bigint, version int, validation string, is_active boolean, "
        "price decimal(18,2), valid_from timestamp, valid_to timestamp"
    ),
    "zones": "zone_id string, department string, wkt string, population int",
    "noise_ranges": "count_min int, count_max int, key_min int, key_max int, noise int",
    "offer_links": (
        "offer_id bigint, event_id bigint, author_id bigint, performer_id bigint, image_vector array<float>"
    ),
    "artists": (
        "artist_id bigint, name string, authority_id string, has_image boolean, "
        "aliases array<struct<category: string, role: string, alias: string>>"
    ),
    "campaign_log": (
        "entry_id bigint, kind string, user_id bigint, campaign string, template_id bigint, day date, "
        "delivered int, opened int, unsubscribed int, session_id string, medium string, platform string, "
        "loaded_on date, cost decimal(18,2), installs int"
    ),
    "query_log": (
        "entry_id bigint, kind string, at timestamp, account string, query string, tables array<string>, "
        "cache_hit boolean, bytes_billed bigint, query_hash string, viewer_id bigint, card_id bigint, "
        "dashboard_id bigint, result_rows bigint"
    ),
    "pages": "page_id bigint, url string, html string",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of ``folder`` under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_events(spark: SparkSession, folder: str) -> DataFrame:
    """The app log with replayed copies removed: one row per event_id.

    Copies of an event are identical, so any representative is exact. The
    deduplication is one hash shuffle, which spreads evenly even when a single
    account holds a large share of the log. Its key repeats the columns that jobs
    filter on, so that Catalyst moves their filters below it and into the scan.
    """
    return read_table(spark, folder, "app_events").dropDuplicates(["event_id", "name", "ts", "user_id"])


class Tables:
    """Lazy accessor over a folder of tables: ``t.offers``, ``t.events``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name == "events":
            return read_events(self.spark, self.folder)
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)


