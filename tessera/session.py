"""Spark session settings the jobs are written for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes: UTC session time, adaptive execution with skew
# handling, Arrow for the few pandas UDFs.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tessera",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session with the job settings, for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(JOB_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = "8g"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there with ``DataFrame.checkpoint``; it
    must be a folder every executor can reach, so it is never invented here.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def materialize(df):
    """Compute ``df`` once for several readers: a reliable checkpoint when
    ``spark.checkpoint.dir`` names a shared folder, else a persisted copy
    that a lost executor recomputes from lineage."""
    spark = df.sparkSession
    if spark.conf.get("spark.checkpoint.dir", None):
        checkpoint_dir(spark)
        return df.checkpoint()
    return df.persist()
