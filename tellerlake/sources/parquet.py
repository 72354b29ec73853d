"""Read input tables from `<data_dir>/<name>.parquet`, either a single Parquet file or a directory of them."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tellerlake.sources import folders
from tellerlake.sources.folders import Folder, file_stream


def read_input(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def stream_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType,
    work_dir: str,
    num_batches: int = 1,
) -> DataFrame:
    """Stream the table, processing its backlog in about `num_batches` micro-batches with a checkpoint after each.

    A large table uses as many batches as `folders.MAX_BATCH_BYTES` requires. A directory is streamed in
    place. A batch cannot contain part of a file, so a single-file table is first split, once, into smaller
    files under `work_dir`. Only a directory can receive new data: a modified single file raises ValueError.
    """
    input_folder = Folder(spark, data_dir)
    entry = f"{name}.parquet"
    path = f"{data_dir}/{entry}"
    if input_folder.has_file(entry):
        _require_unchanged(input_folder, entry, Folder(spark, work_dir))
        if num_batches == 1:
            # The streaming file source rejects a single file's path, but accepts a glob that matches it.
            return file_stream(spark, schema).parquet(f"{data_dir}/{{{name}}}.parquet")
        # Write several files per batch, so that they divide evenly regardless of the number of write tasks.
        path = _get_or_create_split_copy(
            read_input(spark, data_dir, name, schema),
            num_batches**2,
            f"{work_dir}/{name}",
        )
    if num_batches == 1 or input_folder.size(entry) > folders.MAX_BATCH_BYTES:
        return file_stream(spark, schema).parquet(path)
    files = spark.read.schema(schema).parquet(path).inputFiles()
    return file_stream(spark, schema, _ceil_div(len(files), num_batches)).parquet(path)


def _require_unchanged(input_folder: Folder, entry: str, work_folder: Folder) -> None:
    """Raise if the file changed since it was first read. Streams track files by name and silently skip new content."""
    state = f"{input_folder.size(entry)} bytes, modified at {input_folder.modified_at(entry)}"
    marker = f"{entry}.taken"
    if not work_folder.has(marker):
        work_folder.publish(marker, state)
    elif work_folder.read_text(marker) != state:
        raise ValueError(
            f"{input_folder.url}/{entry} has changed since it was read; add files to a folder, or start anew"
        )


def _get_or_create_split_copy(rows: DataFrame, num_files: int, work_dir: str) -> str:
    """Return the path of a copy split into about `num_files` files. A restarted stream must reuse the same copy."""
    folder = Folder(rows.sparkSession, work_dir)
    if not folder.has("complete"):
        attempt_id = uuid4().hex
        rows.write.option(
            "maxRecordsPerFile", _ceil_div(rows.count(), num_files)
        ).parquet(f"{work_dir}/{attempt_id}")
        folder.publish("complete", attempt_id)
    return f"{work_dir}/{folder.read_text('complete')}"


def _ceil_div(total: int, parts: int) -> int:
    return max(1, -(-total // parts))
