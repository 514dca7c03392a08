"""Stored tables: a Parquet folder with a fixed schema and partitioning."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerflow.session import path_exists


@dataclass(frozen=True)
class StoredTable:
    """A table at ``path``; it can be read before anything was written to it."""

    spark: SparkSession
    path: str
    columns: str
    partition_by: tuple[str, ...] = ()

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromDDL(self.columns)

    def create(self) -> None:
        """Write the table without rows, if it is not there yet."""
        if not self.exists():
            self.append(self.spark.createDataFrame([], self.schema))

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """All rows; filters on the partition columns leave whole folders unread."""
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def append(self, rows: DataFrame, partition: str | None = None) -> None:
        """Add rows; columns they lack are null.  Each partition is written by few tasks, a large one by more.

        ``partition`` is the value that all rows have in the first partition
        column.  It need not travel with them.
        """
        folder, parts = self.path, list(self.partition_by)
        if partition is not None:
            folder = f"{folder}/{parts[0]}={partition}"
            rows, parts = rows.drop(parts[0]), parts[1:]
        fields = [f for f in self.schema if partition is None or f.name != self.partition_by[0]]
        rows = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) if f.name in rows.columns
                             else F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
        if parts:
            rows = rows.hint("rebalance", *[F.col(name) for name in parts])
        rows.write.mode("append").partitionBy(*parts).parquet(folder)


def write_once(spark: SparkSession, base: str, write: Callable[[str], None]) -> str:
    """The folder of a completed write, ``base`` or ``base.1`` and so on; ``write`` is called if there is none.

    What an interrupted write left behind is neither read nor touched.
    """
    for number in count():
        folder = f"{base}.{number}" if number else base
        if path_exists(spark, f"{folder}/_SUCCESS"):
            return folder
        if not path_exists(spark, folder):
            write(folder)
            return folder
