"""The corpus pipeline: toxic documents go, repeated lines go, one document of each
group of near copies stays, documents with benchmark passages go, and the rest is
encoded.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the other tables,
and returns a DataFrame. :func:`run` writes each stage's rows and reads them again
for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import queries
from tessera.llm.decontaminate import drop_contaminated
from tessera.llm.jaccard import keep_one_of_each
from tessera.llm.lines import drop_repeated_lines
from tessera.llm.store import keep
from tessera.llm.toxicity import drop_toxic, fit_toxicity


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score under 0.7 for toxicity; null and empty texts stay."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return drop_toxic(docs, fit_toxicity(queries.labelled_toxicity(docs, labels)), least=0.7)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that nearly repeat an earlier one; those left without any line go, null and empty texts stay."""
    return drop_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return keep_one_of_each(docs, percent=80, width=5)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark; null texts stay."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as SentencePiece ids, and whether they decode to its text again."""
    return queries.with_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line dedup", drop_lines),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_documents),
    ("pieces", encode),
]


#: Spark's setting for the rows that a Python worker gets at once.
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def run(spark: SparkSession, folder: str, batch_rows: int = 1000) -> DataFrame:
    """All stages over the documents of ``folder``: (doc_id, pieces, n_pieces, restored).

    Python workers live on from stage to stage with the most memory that any batch
    took, so they get ``batch_rows`` documents at once. The session's own setting is
    put back at the end.
    """
    earlier = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, batch_rows)
    try:
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        for _, stage in STAGES:
            docs = keep(stage(spark, docs, folder))
    finally:
        spark.conf.set(BATCH_SETTING, earlier)
    return docs
