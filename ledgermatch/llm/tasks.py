"""Running Python generators over the partitions of a DataFrame, by Arrow."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgermatch.session import shared_dir

ROWS = 10_000


def find_package(spark: SparkSession) -> None:
    """Let Python workers import this package from where the driver found it,
    for sessions whose workers see the same folders and have no installed copy."""
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(":")
    if (here := str(Path(__file__).resolve().parents[2])) not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = ":".join([*filter(None, paths), here])


def share(spark: SparkSession, value) -> Broadcast:
    """Broadcast a value of bounded size to code that runs in Python workers."""
    find_package(spark)
    return spark.sparkContext.broadcast(value)


def map_rows(df: DataFrame, run: Callable[[Iterator[tuple]], Iterator[tuple]],
             schema: str, rows: int = ROWS) -> DataFrame:
    """`run` takes a partition's rows one after another and yields new rows.

    At most `rows` new rows are held before they go back to Spark.
    """
    find_package(df.sparkSession)
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = run(row for batch in source
                  for row in zip(*(column.to_pylist() for column in batch.columns)))
        while held := list(islice(out, rows)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, field.type) for values, field in zip(zip(*held), fields)],
                schema=fields)

    return df.mapInArrow(batches, schema)


def map_columns(df: DataFrame, run: Callable[[Iterator[list]], Iterator[list]],
                schema: str) -> DataFrame:
    """As `map_rows`, but `run` takes lists of Arrow columns and yields lists of
    arrays (numpy or Arrow), one for each field."""
    find_package(df.sparkSession)
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in run(batch.columns for batch in source):
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, field.type) for values, field in zip(columns, fields)],
                schema=fields)

    return df.mapInArrow(batches, schema)


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` as a table in the shared folder: later steps read it instead of
    computing it again, also after an executor is lost."""
    path = shared_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
