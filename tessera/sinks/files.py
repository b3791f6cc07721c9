"""Writing tables: partitioned refreshes, staged publishes and exports.

Folder moves go through the Hadoop FileSystem of the target path, so the same
code runs on a local disk, HDFS or an object store connector. Nothing here
removes a folder it did not create in the same call.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession


def output_root(spark: SparkSession) -> str:
    """Where jobs publish tables: ``spark.tessera.output.dir`` if set, else the warehouse."""
    root = spark.conf.get("spark.tessera.output.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the output root."""
    return f"{output_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, src = _fs(spark, source)
    _, dst = _fs(spark, target)
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this job wrote earlier in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def balanced(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """``df`` dealt out by its table partitions, large ones to several tasks.

    A task sorts its rows by partition before it writes them. Compressed input may
    unpack to many times its size, so tasks as cut for reading could need gigabytes.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], replace_partitions: bool = True) -> None:
    """Write Parquet partitioned by ``partition_by``.

    With ``replace_partitions`` only the partitions present in ``df`` are
    replaced (dynamic overwrite), so a rerun of some days leaves every other
    day untouched; otherwise rows are appended.
    """
    writer = balanced(df, partition_by).write.partitionBy(*partition_by)
    if replace_partitions:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.parquet(path)


def publish(spark: SparkSession, df: DataFrame, table_root: str, fmt: str = "parquet",
            partition_by: list[str] | None = None) -> str:
    """Full refresh of a serving table that readers never see half-written.

    The rows go to a staging folder (its leading underscore hides it from
    readers); only after the write has completed is it renamed to a version
    folder ``v-<utc time>-<token>``. The rename is atomic on HDFS and local
    disks, and readers take the greatest version name, so the swap happens
    at that single step. Older versions stay for rollback and retention.
    Returns the published folder.
    """
    return release(spark, stage(df, table_root, fmt, partition_by), table_root)


def stage(df: DataFrame, table_root: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Write a new version of a table where readers don't see it, and return its folder."""
    staging = f"{table_root}/_staging-{uuid.uuid4().hex[:12]}"
    balanced(df, partition_by).write.mode("errorifexists").format(fmt).partitionBy(*(partition_by or [])).save(staging)
    return staging


def release(spark: SparkSession, staging: str, table_root: str) -> str:
    """Make a staged version the current one."""
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    version = f"{table_root}/v-{stamp}-{staging.rpartition('-')[2]}"
    rename(spark, staging, version)
    return version


def current_version(spark: SparkSession, table_root: str) -> str:
    """Folder of the latest completed version of a published table."""
    versions = [name for name in list_folders(spark, table_root) if name.startswith("v-")]
    if not versions:
        raise FileNotFoundError(f"no published version under {table_root}")
    return f"{table_root}/{max(versions)}"
