"""The store: six tables in Spark's catalog, created if absent and loaded by key.

Tick and snapshot tables are partitioned by UTC date, so a load compares its keys only with
stored rows of the dates that it touches. Loading the same rows again adds nothing.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickframe.functions.dates import utc_date
from tickframe.operators.series import STORED_DATE, absent_rows, first_per_key
from tickframe.schemas import TABLE_SCHEMAS
from tickframe.session import fresh_dir, materialize
from tickframe.sources.tables import read_table


@dataclass(frozen=True)
class StoredTable:
    """How rows of a table are told apart, and which of several given rows of one key is taken."""

    key: tuple[str, ...]
    lowest: str = "seq"
    time: str | None = None


STORE = {
    "market_ticks": StoredTable(("symbol", "fetched_at"), time="fetched_at"),
    "market_snapshots": StoredTable(("coin_id", "fetched_at"), time="fetched_at"),
    "paper_portfolio": StoredTable(("seq",)),
    "paper_positions": StoredTable(("account_id", "symbol"), lowest="position_id"),
    "paper_trades": StoredTable(("seq",)),
    "paper_equity": StoredTable(("seq",)),
}


def new_store(spark: SparkSession) -> str:
    """Create an empty database in a fresh folder; returns its name."""
    name = f"store_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{fresh_dir(spark, 'store')}'")
    return name


def create_table(spark: SparkSession, database: str, name: str) -> bool:
    """Create one table with its declared columns unless it exists; returns whether this call did."""
    if spark.catalog.tableExists(f"{database}.{name}"):
        return False
    columns, partitions = TABLE_SCHEMAS[name], ""
    if STORE[name].time:
        columns, partitions = f"{columns}, {STORED_DATE} DATE", f"PARTITIONED BY ({STORED_DATE})"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({columns}) USING parquet {partitions}")
    return True


def insert_absent(rows: DataFrame, database: str, name: str) -> int:
    """Add the rows whose key the table does not hold yet, as they are; returns their number.

    Of rows with equal keys, the lowest one is taken. Null keys are equal to each other.
    """
    table, key = STORE[name], list(STORE[name].key)
    target = rows.sparkSession.table(f"{database}.{name}")
    order = [table.lowest, *[c for c in rows.columns if c not in (*key, table.lowest)]]
    first = first_per_key(rows, key, order)
    if table.time:
        first = first.withColumn(STORED_DATE, utc_date(table.time))
    fresh = materialize(absent_rows(first, target, key, table.time).select(*target.columns))
    count = fresh.count()
    if count:
        if table.time:
            # Ranges of (date, key): few files per date, and a busy date is shared by several tasks.
            fresh = fresh.repartitionByRange(STORED_DATE, *key)
        fresh.write.insertInto(f"{database}.{name}")
    return count


def create_tables(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Set up the store: create its tables if absent and load the given rows that they do not hold.

    ``database`` is the catalog database to fill, by default a new one. Returns one row per table with
    what this run created and added.
    """
    if database is None:
        database = new_store(spark)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    report = []
    for name in STORE:
        created = create_table(spark, database, name)
        given = read_table(spark, tables_dir, name)
        added = insert_absent(given, database, name)
        report.append((name, created, given.count(), added, spark.table(f"{database}.{name}").count()))
    return spark.createDataFrame(
        report, "table_name STRING, created BOOLEAN, rows_given BIGINT, rows_added BIGINT, rows_stored BIGINT")


CREATE_TABLES_SQL = "\nUNION ALL ".join(f"""
SELECT '{name}' AS table_name, true AS created, (SELECT count(*) FROM {name}) AS rows_given, count(*) AS rows_added,
       count(*) AS rows_stored FROM (SELECT DISTINCT {', '.join(table.key)} FROM {name})""" for name, table in STORE.items())
