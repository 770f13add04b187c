"""Reading feeds from a lake folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.sources.schemas import FEEDS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one feed of a lake folder with its declared schema.

    Floating-point ``NaN`` is turned into SQL ``NULL`` so that missing
    values behave as missing everywhere (``NaN > 1`` is true in Spark).
    """
    schema = FEEDS[name]
    df = spark.read.schema(schema).parquet(table_path(root, name))
    doubles = [f.name for f in schema.fields
               if f.dataType.typeName() == "double"]
    if doubles:
        df = df.withColumns({
            c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in doubles})
    return df


class Lake:
    """The feeds of one lake folder, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in FEEDS:
            return read_feed(self.spark, self.root, name)
        raise AttributeError(name)
