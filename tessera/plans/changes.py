"""Change sets between table versions: score deltas, validated link deltas
and hash-based upserts of item vectors.

Each merge is one full outer (or left) join of the two sides on the entity
key, so the work is a single shuffle of both sides by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sinks.files import current_version, new_run_folder, publish
from tessera.sources.tables import Tables

# --- offer_quality_delta ----------------------------------------------------


def score_delta(new: DataFrame, previous: DataFrame, key: str, score: str) -> DataFrame:
    """Rows of ``new`` to send: 'add' when the key was never exported,
    'update' when its score differs (null equals null); unchanged keys drop."""
    prev = previous.select(key, F.col(score).alias("_prev"), F.lit(True).alias("_seen"))
    j = new.select(key, score).join(prev, key, "left")
    action = F.when(F.col("_seen").isNull(), F.lit("add")).when(~F.col(score).eqNullSafe(F.col("_prev")), F.lit("update"))
    return j.select(key, score, action.alias("action")).filter(F.col("action").isNotNull())


# --- cluster_delta_validate_apply ---------------------------------------------


def resolve_changes(changes: DataFrame, key: str) -> DataFrame:
    """Drop an entity's 'update' rows when it also has a 'remove' row."""
    removed = changes.filter(F.col("action") == "remove").select(key).distinct()
    updates = changes.filter(F.col("action") == "update").join(removed, key, "left_anti")
    return changes.filter(F.col("action") != "update").unionByName(updates)


def validate_changes(current: DataFrame, changes: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split a change set into valid rows and rejected rows with a reason.

    Updates and removes must name a key present in ``current``; adds must
    name an absent one. One left join of the change set with the current keys.
    """
    present = current.select(key).distinct().withColumn("_present", F.lit(True))
    marked = changes.join(present, key, "left").withColumn("_present", F.coalesce("_present", F.lit(False)))
    reason = (
        F.when((F.col("action") == "add") & F.col("_present"), F.lit("add of a linked offer"))
        .when((F.col("action").isin("update", "remove")) & ~F.col("_present"), F.lit(F.concat(F.col("action"), F.lit(" of an unlinked offer"))))
        .when(~F.col("action").isin("add", "update", "remove"), F.lit("unknown action"))
    )
    marked = marked.withColumn("reason", reason).drop("_present")
    valid = marked.filter(F.col("reason").isNull()).drop("reason")
    rejected = marked.filter(F.col("reason").isNotNull())
    return valid, rejected


def apply_changes(current: DataFrame, valid: DataFrame, key: str, value: str) -> DataFrame:
    """Current links minus removed or updated keys, plus added or updated rows."""
    touched = valid.filter(F.col("action").isin("remove", "update")).select(key)
    kept = current.join(touched, key, "left_anti").select(key, value)
    added = valid.filter(F.col("action").isin("add", "update")).select(key, value)
    return kept.unionByName(added)


def cluster_delta_validate_apply(spark: SparkSession, current: DataFrame, changes: DataFrame,
                                 rejected_path: str) -> DataFrame:
    """Validate ``changes`` against ``current`` links, write the rejected rows
    with their reason to ``rejected_path`` and return the applied links."""
    valid, rejected = validate_changes(current, resolve_changes(changes, "offer_id"), "offer_id")
    rejected.write.mode("errorifexists").parquet(rejected_path)
    return apply_changes(current, valid, "offer_id", "cluster_id")


# --- offer_vectors_upsert ---------------------------------------------------


def content_hash(text) -> F.Column:
    """Lower-case hex MD5 of the text with surrounding blanks removed."""
    return F.md5(F.trim(text))


def upsert_by_hash(target: DataFrame, source: DataFrame, key: str, hash_col: str = "content_hash") -> DataFrame:
    """Merge ``source`` into ``target`` by key, keeping a stored row when its
    content hash is unchanged. ``updated`` marks rows taken from the source,
    which are the only ones whose vector must be recomputed."""
    columns = [c for c in target.columns]
    t = target.select(*[F.col(c).alias(f"_t_{c}") for c in columns])
    s = source.select(*[F.col(c).alias(f"_s_{c}") for c in columns])
    j = t.join(s, F.col(f"_t_{key}") == F.col(f"_s_{key}"), "full")
    take_source = F.col(f"_s_{key}").isNotNull() & (
        F.col(f"_t_{key}").isNull() | ~F.col(f"_t_{hash_col}").eqNullSafe(F.col(f"_s_{hash_col}"))
    )
    return j.select(
        *[F.when(take_source, F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}")).alias(c) for c in columns],
        take_source.alias("updated"),
    )


def offer_vectors_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the stored offer vectors with the current offers' content hashes
    and publish the result as a new version of the vector table."""
    t = Tables(spark, folder)
    target = t.offer_vectors.select("offer_id", "content_hash", "vector", "model_version")
    source = t.offers.select(
        "offer_id", content_hash("name").alias("content_hash"),
        F.lit(None).cast("array<float>").alias("vector"), F.lit(None).cast("string").alias("model_version"),
    )
    merged = upsert_by_hash(target, source, "offer_id")
    root = new_run_folder(spark, "offer_vectors")
    publish(spark, merged, root)
    return spark.read.parquet(current_version(spark, root)).select("offer_id", "content_hash", "updated")


OFFER_VECTORS_UPSERT_SQL = """
WITH s AS (SELECT offer_id, md5(trim(name)) AS h FROM offers)
SELECT coalesce(s.offer_id, t.offer_id) AS offer_id,
  CASE WHEN s.offer_id IS NOT NULL AND (t.offer_id IS NULL OR t.content_hash IS DISTINCT FROM s.h) THEN s.h ELSE t.content_hash END AS content_hash,
  s.offer_id IS NOT NULL AND (t.offer_id IS NULL OR t.content_hash IS DISTINCT FROM s.h) AS updated
FROM offer_vectors t FULL JOIN s ON t.offer_id = s.offer_id
"""


# --- offer_embedding_refresh ---------------------------------------------------


def hashing_encoder(dims: int = 32):
    """A dependency-free text encoder: hashed word counts, L2-normalised.

    Stands wherever a learned encoder is not deployed; any callable mapping a
    pandas Series of texts to an (n, dims) float array can replace it.
    """
    import re
    import zlib

    import numpy as np

    def encode(texts):
        out = np.zeros((len(texts), dims), dtype="float32")
        for i, text in enumerate(texts):
            for word in re.findall(r"\w+", (text or "").lower()):
                h = zlib.crc32(word.encode("utf-8"))
                out[i, h % dims] += 1.0 if (h >> 16) & 1 else -1.0
        norms = np.linalg.norm(out, axis=1, keepdims=True)
        return out / np.where(norms > 0, norms, 1.0)

    return encode


def encode_texts(df: DataFrame, text: str, encoder, batch_rows: int = 256) -> DataFrame:
    """Add ``vector`` = encoder(text) computed in Arrow batches on the executors."""
    import pandas as pd
    from pyspark.sql.types import ArrayType, FloatType, StructField, StructType

    schema = StructType(df.schema.fields + [StructField("vector", ArrayType(FloatType()))])

    def run(batches):
        for pdf in batches:
            for start in range(0, len(pdf), batch_rows):
                part = pdf.iloc[start:start + batch_rows].copy()
                vectors = encoder(part[text].tolist())
                part["vector"] = pd.Series([list(map(float, v)) for v in vectors], index=part.index)
                yield part

    return df.mapInPandas(run, schema)


def refresh_embeddings(stored: DataFrame, prompts: DataFrame, encoder, model_version: str) -> DataFrame:
    """Re-encode only offers whose prompt hash changed or that are new, and
    upsert them into the stored vectors (unchanged rows keep their vector)."""
    source = prompts.select("offer_id", "prompt", F.md5("prompt").alias("content_hash"))
    current = stored.select("offer_id", "content_hash")
    changed = source.join(current, ["offer_id", "content_hash"], "left_anti")
    fresh = encode_texts(changed, "prompt", encoder).select(
        "offer_id", "content_hash", "vector", F.lit(model_version).alias("model_version"))
    return upsert_by_hash(stored.select("offer_id", "content_hash", "vector", "model_version"), fresh, "offer_id")


def offer_embedding_refresh(spark: SparkSession, folder: str) -> DataFrame:
    from tessera.plans.catalogue import offer_prompts

    stored = Tables(spark, folder).offer_vectors
    merged = refresh_embeddings(stored, offer_prompts(spark, folder), hashing_encoder(32), "hashing-32")
    root = new_run_folder(spark, "offer_vectors_refresh")
    publish(spark, merged, root)
    return spark.read.parquet(current_version(spark, root))
