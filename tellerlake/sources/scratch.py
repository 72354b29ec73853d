"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def scratch_dir(spark: SparkSession) -> str:
    """Return a unique path that is accessible to every executor."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _local_scratch_root()
    return f"{root.rstrip('/')}/tellerlake-{uuid4().hex}"


@cache
def _local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="tellerlake-")


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch space as Parquet and read them back.

    This truncates the lineage in a way that survives executor loss, and gives Spark accurate size statistics.
    """
    path = scratch_dir(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within the block. Lineage is kept, so Spark can recompute after executor loss."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
