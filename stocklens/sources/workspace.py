"""Temporary storage in the cluster's shared checkpoint folder, which survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stocklens.sources import files


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if folder:
        return folder
    if spark_context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="stocklens-"))
    return spark_context.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/stocklens/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary folder that is deleted on exit. Tables in it must not be read after the block."""
    folder = make_unique_path(spark, "scratch")
    try:
        yield folder
    finally:
        files.remove(spark, folder)


def materialize(rows: DataFrame, scratch_path: str | None = None) -> DataFrame:
    """Write a DataFrame to a temporary Parquet table and read it back, so it is computed only once.

    This truncates lineage and freezes nondeterministic values. Unlike a checkpoint, the table supports
    column pruning and provides size statistics for join planning. It is deleted when the session ends,
    or together with the `scratch_folder` if one is passed as `scratch_path`.
    """
    spark = rows.sparkSession
    folder = (
        f"{scratch_path}/{uuid.uuid4().hex}"
        if scratch_path
        else make_unique_path(spark, "working")
    )
    rows.write.parquet(folder)
    if not scratch_path:
        files.remove_at_exit(spark, folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame, which also provides size statistics, and unpersist it on exit."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
