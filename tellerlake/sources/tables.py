"""Crash-safe Parquet tables. Each supports one writer at a time.

Data files are never overwritten or deleted: a write becomes visible only once it is committed, and
in-flight readers can still read the files they started with.
"""

from __future__ import annotations

import json
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tellerlake.sources.folders import Folder, file_stream

_DESCRIPTION = "_table.json"
_SEED = "_seed/complete"


class Table:
    """A table directory with a comment and a schema, both fixed by the first writer."""

    def __init__(self, spark: SparkSession, path: str, comment: str = "") -> None:
        self.spark = spark
        self.path = path
        self.comment = comment
        self._folder = Folder(spark, path)

    @property
    def checkpoint_dir(self) -> str:
        """The checkpoint location of the stream that writes to this table."""
        return f"{self.path}/_checkpoint"

    def exists(self) -> bool:
        return self._folder.has(_DESCRIPTION)

    def schema(self) -> StructType:
        return StructType.fromJson(self._description["schema"])

    def declare(self, schema: StructType | str) -> None:
        """Create an empty table, or validate that the existing table's columns match `schema`."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if not self.exists():
            self._folder.publish(_DESCRIPTION, json.dumps(self._describe(schema)))
        elif _get_column_types(self.schema()) != _get_column_types(schema):
            raise ValueError(
                f"{self.path} holds {self.schema().simpleString()}, not {schema.simpleString()}"
            )

    def _describe(self, schema: StructType) -> dict:
        return {"comment": self.comment, "schema": schema.toNullable().jsonValue()}

    @cached_property
    def _description(self) -> dict:
        if not self.exists():
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return json.loads(self._folder.read_text(_DESCRIPTION))


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


class AppendTable(Table):
    """An append-only table that serves as an exactly-once sink for one stream and as a source for others."""

    def append(self, stream: DataFrame) -> StreamingQuery:
        """Append all data currently available in `stream`. Returns the finished query, for its metrics."""
        self.declare(stream.schema)
        writer = stream.writeStream.format("parquet").trigger(availableNow=True)
        query = writer.start(self.path, checkpointLocation=self.checkpoint_dir)
        query.awaitTermination()
        return query

    def seed(self, rows: DataFrame) -> None:
        """Seed the table once with rows already processed downstream. Batch reads include them; streams do not."""
        self.declare(rows.schema)
        if not self._folder.has(_SEED):
            attempt_dir = f"_seed/{uuid4().hex}"
            rows.write.parquet(f"{self.path}/{attempt_dir}")
            self._folder.publish(_SEED, attempt_dir)

    def read(self) -> DataFrame:
        reader = self.spark.read.schema(self.schema())
        appended = reader.parquet(self.path)
        if not self._folder.has(_SEED):
            return appended
        return appended.union(
            reader.parquet(f"{self.path}/{self._folder.read_text(_SEED)}")
        )

    def stream(self) -> DataFrame:
        """Stream the rows appended since the consuming query last ran."""
        return file_stream(self.spark, self.schema()).parquet(self.path)
