"""Catalogue jobs: stock bookability, product codes, match keys, names and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import artist_name, extra_field, ts_lit
from tessera.functions.text import (
    clean_code,
    clean_person_name,
    collapse_blanks,
    decode_public_id,
    is_isbn,
    name_key,
    public_id,
    sorted_key,
    strip_accents,
    title_volume,
    title_work,
)
from tessera.sources.tables import Tables

AS_OF = "2025-01-01T00:00:00Z"

# Oracle prelude: JSON fields of ``extra`` (null when extra is not valid JSON).
OFFERS_SQL = """
o AS (
  SELECT *,
    CASE WHEN json_valid(extra) THEN json_extract_string(extra, '$.author') END AS author,
    CASE WHEN json_valid(extra) THEN json_extract_string(extra, '$.performer') END AS performer,
    CASE WHEN json_valid(extra) THEN json_extract_string(extra, '$.genre_code') END AS genre_code
  FROM offers
)"""


# --- bookable_stock --------------------------------------------------------


def bookable_stock(stock: DataFrame, bookings: DataFrame, as_of) -> DataFrame:
    """Remaining quantity and bookability of every stock at ``as_of``.

    Bookings are summed per stock before the join (one row per stock meets
    one row per stock), so a popular stock never multiplies rows.
    """
    booked = (
        bookings.filter(~F.col("is_cancelled"))
        .groupBy("stock_id")
        .agg(F.sum("quantity").alias("booked"))
    )
    s = stock.join(booked, "stock_id", "left").withColumn(
        "booked", F.coalesce("booked", F.lit(0)).cast("long")
    )
    remaining = F.when(
        F.col("quantity").isNotNull(), F.greatest(F.col("quantity") - F.col("booked"), F.lit(0))
    ).cast("long")
    bookable = (
        ~F.col("is_deleted")
        & (F.col("quantity").isNull() | (remaining > 0))
        & (F.col("booking_limit").isNull() | (F.col("booking_limit") >= as_of))
        & (F.col("starts").isNull() | (F.col("starts") >= as_of))
    )
    return s.select(
        "stock_id", "offer_id", "booked", remaining.alias("remaining"),
        bookable.alias("is_bookable"), "price",
    )


def bookable_stock_at(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return bookable_stock(t.stock, t.bookings, ts_lit(AS_OF)).drop("price")


BOOKABLE_STOCK_SQL = """
WITH b AS (SELECT stock_id, sum(quantity) AS booked FROM bookings WHERE NOT is_cancelled GROUP BY 1),
s AS (SELECT s.*, CAST(coalesce(b.booked, 0) AS BIGINT) AS booked FROM stock s LEFT JOIN b USING (stock_id))
SELECT stock_id, offer_id, booked,
  CASE WHEN quantity IS NULL THEN NULL ELSE CAST(greatest(quantity - booked, 0) AS BIGINT) END AS remaining,
  (NOT is_deleted) AND (quantity IS NULL OR quantity - booked > 0)
   AND (booking_limit IS NULL OR booking_limit >= TIMESTAMPTZ '2025-01-01 00:00:00+00')
   AND (starts IS NULL OR starts >= TIMESTAMPTZ '2025-01-01 00:00:00+00') AS is_bookable
FROM s
"""


# --- clean_product_codes / product_majority_code --------------------------


def product_codes(offers: DataFrame) -> DataFrame:
    code = clean_code("ean")
    return offers.select("offer_id", code.alias("code"), is_isbn(code).alias("is_isbn"))


def clean_product_codes(spark: SparkSession, folder: str) -> DataFrame:
    return product_codes(Tables(spark, folder).offers)


CLEAN_PRODUCT_CODES_SQL = """
WITH c AS (
  SELECT offer_id, regexp_replace(ean, '[\\p{L}\\s-]', '', 'g') AS d FROM offers
),
k AS (SELECT offer_id, CASE WHEN regexp_full_match(d, '[0-9]{10}|[0-9]{13}') THEN d END AS code FROM c)
SELECT offer_id, code,
  coalesce(length(code) = 10 OR (length(code) = 13 AND (starts_with(code, '978') OR starts_with(code, '979'))), false) AS is_isbn
FROM k
"""


def majority_value(df: DataFrame, key: str, value: str, order: str) -> DataFrame:
    """Per ``key``, the ``value`` held by most rows; ties go to the value whose
    greatest ``order`` is highest. Two map-side-combined aggregations."""
    votes = (
        df.filter(F.col(value).isNotNull())
        .groupBy(key, value)
        .agg(F.count(F.lit(1)).alias("_votes"), F.max(order).alias("_top"))
    )
    return votes.groupBy(key).agg(
        F.max(F.struct("_votes", "_top", value))[value].alias(f"majority_{value}")
    )


def product_majority_code(spark: SparkSession, folder: str) -> DataFrame:
    offers = Tables(spark, folder).offers.filter(F.col("product_id").isNotNull())
    coded = offers.select("offer_id", "product_id", clean_code("ean").alias("code"))
    winners = majority_value(coded, "product_id", "code", "offer_id")
    return coded.join(winners, "product_id", "left").select(
        "offer_id", "product_id", F.col("majority_code")
    )


PRODUCT_MAJORITY_CODE_SQL = """
WITH c AS (
  SELECT offer_id, product_id, regexp_replace(ean, '[\\p{L}\\s-]', '', 'g') AS d FROM offers WHERE product_id IS NOT NULL
),
k AS (SELECT offer_id, product_id, CASE WHEN regexp_full_match(d, '[0-9]{10}|[0-9]{13}') THEN d END AS code FROM c),
v AS (SELECT product_id, code, count(*) AS n, max(offer_id) AS top FROM k WHERE code IS NOT NULL GROUP BY 1, 2),
w AS (SELECT product_id, arg_max(code, (n, top)) AS majority_code FROM v GROUP BY 1)
SELECT k.offer_id, k.product_id, w.majority_code FROM k LEFT JOIN w USING (product_id)
"""


# --- offer_name_keys / split_title_volume ---------------------------------


def name_keys(offers: DataFrame) -> DataFrame:
    keyed = offers.select("offer_id", name_key("name").alias("name_key"))
    return keyed.withColumn("sorted_key", sorted_key("name_key"))


def offer_name_keys(spark: SparkSession, folder: str) -> DataFrame:
    return name_keys(Tables(spark, folder).offers)


def split_titles(keys: DataFrame, key: str = "name_key") -> DataFrame:
    return keys.select(
        "offer_id", title_work(key).alias("work"), title_volume(key).alias("volume")
    )


def split_title_volume(spark: SparkSession, folder: str) -> DataFrame:
    return split_titles(name_keys(Tables(spark, folder).offers))


# --- standardize_artist_names ---------------------------------------------


def standardize_names(offers: DataFrame) -> DataFrame:
    raw = F.coalesce(extra_field("author"), extra_field("performer"))
    return (
        offers.select("offer_id", raw.alias("raw_name"))
        .filter(F.col("raw_name").isNotNull())
        .withColumn("clean_name", clean_person_name("raw_name"))
    )


def standardize_artist_names(spark: SparkSession, folder: str) -> DataFrame:
    return standardize_names(Tables(spark, folder).offers)


# --- offer_completeness_score ---------------------------------------------

# Defect weights of the completeness score; they total 8.5.
COMPLETENESS_WEIGHTS = {
    "no_image": 2.0,
    "no_description": 1.5,
    "short_description": 1.0,
    "no_product": 1.0,
    "no_code": 1.0,
    "no_extra": 1.0,
    "no_price": 1.0,
}


def completeness(offers: DataFrame, stock: DataFrame) -> DataFrame:
    """1 − weighted share of defects, rounded to one decimal.

    A condition that cannot be evaluated (null input) counts as a defect.
    """
    priced = stock.groupBy("offer_id").agg((F.count("price") > 0).alias("_priced"))
    o = offers.join(priced, "offer_id", "left")
    defects = {
        "no_image": ~F.col("has_image"),
        "no_description": F.trim("description") == "",
        "short_description": F.length("description") < 100,
        "no_product": F.col("product_id").isNull(),
        "no_code": clean_code("ean").isNull(),
        "no_extra": F.size(F.json_object_keys("extra")) == 0,
        "no_price": ~F.col("_priced"),
    }
    penalty = sum(
        F.coalesce(cond, F.lit(True)).cast("double") * F.lit(COMPLETENESS_WEIGHTS[name])
        for name, cond in defects.items()
    )
    total = sum(COMPLETENESS_WEIGHTS.values())
    score = F.round((F.lit(1.0) - penalty / F.lit(total)).cast("decimal(10,6)"), 1).cast("double")
    return o.select("offer_id", score.alias("score"))


def offer_completeness_score(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return completeness(t.offers, t.stock)


OFFER_COMPLETENESS_SCORE_SQL = """
WITH p AS (SELECT offer_id, count(price) > 0 AS priced FROM stock GROUP BY 1),
c AS (
  SELECT o.offer_id,
    CAST(coalesce(NOT has_image, true) AS INT) * 2.0
    + CAST(coalesce(trim(description) = '', true) AS INT) * 1.5
    + CAST(coalesce(length(description) < 100, true) AS INT) * 1.0
    + CAST(product_id IS NULL AS INT) * 1.0
    + CAST(NOT coalesce(regexp_full_match(regexp_replace(ean, '[\\p{L}\\s-]', '', 'g'), '[0-9]{10}|[0-9]{13}'), false) AS INT) * 1.0
    + CAST(coalesce(CASE WHEN json_valid(extra) AND json_type(extra) = 'OBJECT' THEN len(json_keys(extra)) = 0 END, true) AS INT) * 1.0
    + CAST(coalesce(NOT p.priced, true) AS INT) * 1.0 AS penalty
  FROM offers o LEFT JOIN p USING (offer_id)
)
SELECT offer_id, CAST(round(CAST(1 - penalty / 8.5 AS DECIMAL(10, 6)), 1) AS DOUBLE) AS score FROM c
"""


# --- restricted_offers_by_taxonomy ----------------------------------------

# Taxonomy prefixes and the flag each one raises.
TAXONOMY_RULES = [("0108", "restricted"), ("0703", "blocked"), ("05", "restricted")]


def flag_by_prefix(items: DataFrame, code: str, rules=TAXONOMY_RULES) -> DataFrame:
    """Restricted and blocked flags OR-ed over prefix rules.

    The rules are a short parameter list folded into one expression per flag,
    so the test runs inside the scan with no join.
    """
    out = items
    for kind in sorted({k for _, k in rules}):
        hits = [F.col(code).startswith(prefix) for prefix, k in rules if k == kind]
        cond = hits[0]
        for h in hits[1:]:
            cond = cond | h
        out = out.withColumn(kind, F.coalesce(cond, F.lit(False)))
    return out


def restricted_offers_by_taxonomy(spark: SparkSession, folder: str) -> DataFrame:
    offers = Tables(spark, folder).offers.select(
        "offer_id", extra_field("genre_code").alias("genre_code")
    )
    return flag_by_prefix(offers, "genre_code").select("offer_id", "genre_code", "restricted", "blocked")


RESTRICTED_OFFERS_BY_TAXONOMY_SQL = f"""
WITH {OFFERS_SQL.strip()}
SELECT offer_id, genre_code,
  coalesce(starts_with(genre_code, '0108') OR starts_with(genre_code, '05'), false) AS restricted,
  coalesce(starts_with(genre_code, '0703'), false) AS blocked
FROM o
"""


# --- offer_prompts ---------------------------------------------------------

# Prompt features in order, with their labels.
PROMPT_FEATURES = [("name", "Title"), ("subcategory", "Subcategory"), ("artist", "Artist"),
                   ("description", "Description")]


def build_prompts(items: DataFrame, features=PROMPT_FEATURES) -> DataFrame:
    lines = []
    for column, label in features:
        value = F.trim(F.col(column))
        lines.append(F.when(value != "", F.concat(F.lit(f"{label} : "), value)))
    prompt = F.concat_ws("\n", *lines)
    return items.select("offer_id", prompt.alias("prompt")).filter(F.col("prompt") != "")


def offer_prompts(spark: SparkSession, folder: str) -> DataFrame:
    offers = Tables(spark, folder).offers.withColumn(
        "artist", F.coalesce(extra_field("author"), extra_field("performer"))
    )
    return build_prompts(offers)


OFFER_PROMPTS_SQL = f"""
WITH {OFFERS_SQL.strip()},
p AS (
  SELECT offer_id, concat_ws(chr(10),
    CASE WHEN trim(name) <> '' THEN 'Title : ' || trim(name) END,
    CASE WHEN trim(subcategory) <> '' THEN 'Subcategory : ' || trim(subcategory) END,
    CASE WHEN trim(coalesce(author, performer)) <> '' THEN 'Artist : ' || trim(coalesce(author, performer)) END,
    CASE WHEN trim(description) <> '' THEN 'Description : ' || trim(description) END) AS prompt
  FROM o
)
SELECT offer_id, prompt FROM p WHERE prompt <> ''
"""


# --- public_id_alignment --------------------------------------------------


def public_id_alignment(spark: SparkSession, folder: str) -> DataFrame:
    offers = Tables(spark, folder).offers.select("offer_id")
    encoded = offers.withColumn("public_id", public_id("offer_id"))
    return encoded.withColumn("decoded", decode_public_id("public_id"))


# --- canonical_venue_names ------------------------------------------------


def pick_canonical(entities: DataFrame, key: str, name: str, score: str) -> DataFrame:
    """Group rows by an accent-free lower-case name and elect the best-scored one.

    Election is a grouped max over (score, −id), joined back: map-side
    combined, so a very common name does not load one task.
    """
    keyed = entities.withColumn(
        "group_key", collapse_blanks(F.lower(strip_accents(F.col(name))))
    )
    winners = keyed.groupBy("group_key").agg(
        F.max(F.struct(F.col(score), (-F.col(key)).alias("_neg")))["_neg"].alias("_neg"),
        F.count(F.lit(1)).cast("int").alias("group_size"),
    )
    return keyed.join(winners, "group_key").select(
        key,
        "group_key",
        (-F.col("_neg")).alias(f"canonical_{key}"),
        (F.col(key) != -F.col("_neg")).alias("is_duplicate"),
        "group_size",
    )


def canonical_venue_names(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    counts = t.offers.groupBy("venue_id").agg(F.count(F.lit(1)).alias("offers"))
    venues = t.venues.join(counts, "venue_id", "left").fillna(0, ["offers"])
    return pick_canonical(venues, "venue_id", "name", "offers")
