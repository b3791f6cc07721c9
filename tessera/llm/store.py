"""Intermediate tables and size-checked broadcasts shared by the corpus operators."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of a few numbers that any executor holds easily (about 100 MB once hashed).
BROADCAST_ROWS = 2_000_000


def shared_folder(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir``, which all executors share.

    A single-machine session without that setting gets a temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="run-")
    return f"{root.rstrip('/')}/{uuid.uuid4().hex}"


def keep(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared folder and read it from there, so that
    several readers share the work and a lost executor costs none of it."""
    spark = df.sparkSession
    folder = shared_folder(spark)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def small(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``most`` rows; else as it
    is, for Spark to join by a shuffle. ``df`` should be cheap to count."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def slices(frame: pd.DataFrame, text: str, chars: int = 1_000_000) -> Iterator[pd.DataFrame]:
    """Parts of ``frame`` whose texts have about ``chars`` characters together,
    which bounds a task's memory; a longer text is a part of its own."""
    sizes = frame[text].str.len().fillna(0).to_numpy()
    first = total = 0
    for i, size in enumerate(sizes):
        if i > first and total + size > chars:
            yield frame.iloc[first:i]
            first, total = i, 0
        total += size
    if first < len(frame):
        yield frame.iloc[first:]
