"""Reading stored tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from tickframe.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: Iterable[str] | None = None, path: str | None = None) -> DataFrame:
    """Read one stored table with its declared schema.

    Selecting ``columns`` here lets the scan read only those columns. A table
    that does not exist yet reads as a typed empty frame, as a ledger that has
    never been written is simply empty.
    """
    schema = TABLE_SCHEMAS[name]
    location = path or table_path(tables_dir, name)
    try:
        df = spark.read.schema(schema).parquet(location)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        df = spark.createDataFrame([], schema)
    if columns is not None:
        df = df.select(*columns)
    return df
