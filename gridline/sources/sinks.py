"""Writing a warehouse: Parquet directories (typed or all-text) and catalog tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from gridline import functions as G


def text_column(c: Column, dtype) -> Column:
    """A column rendered as text that lenient casts read back to the same value.

    Integers in plain decimal; doubles in Spark's shortest round-trip form;
    booleans as '0'/'1'; timestamps as 'YYYY-MM-DDTHH:MM:SS[.ffffff]'; text unchanged.
    """
    if isinstance(dtype, BooleanType):
        return F.when(c, F.lit("1")).when(~c, F.lit("0"))
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return G.timestamp_text(c)
    if isinstance(dtype, (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType)):
        return c.cast("string")
    return c.cast("string")


def to_text(df: DataFrame) -> DataFrame:
    """Every column as a string, names kept."""
    return df.select(*[text_column(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])


def write_warehouse(
    wh: Mapping[str, DataFrame], root: str, as_text: bool = False, partition_by: str | None = None
) -> DataFrame:
    """Write each table to ``<root>/<table>``, replacing earlier output; one row per table with rows written.

    The row counts are read back from the written files.
    """
    spark = next(iter(wh.values())).sparkSession
    report = None
    for name, df in wh.items():
        path = f"{root.rstrip('/')}/{name}"
        out = to_text(df) if as_text else df
        writer = out.write.mode("overwrite")
        if partition_by and partition_by in out.columns:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        part = spark.read.schema(out.schema).parquet(path).agg(F.count(F.lit(1)).alias("rows_written")).select(
            F.lit(name).alias("table_name"), "rows_written"
        )
        report = part if report is None else report.unionByName(part)
    return report


def save_warehouse(spark: SparkSession, wh: Mapping[str, DataFrame], database: str, location: str | None = None) -> DataFrame:
    """Create or replace one catalog table per warehouse table in ``database``; row counts read back."""
    quoted = f"`{database.replace('`', '``')}`"
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted}{where}")
    report = None
    for name, df in wh.items():
        full = f"{quoted}.`{name}`"
        df.write.mode("overwrite").format("parquet").saveAsTable(full)
        part = spark.table(full).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        report = part if report is None else report.unionByName(part)
    return report


def init_warehouse(spark: SparkSession, root: str, reset: bool = False) -> dict[str, str]:
    """Create the eight warehouse tables, empty and typed, as ``<root>/<table>`` directories.

    An existing table is kept unless ``reset`` is set, in which case it is
    replaced by an empty one. Returns the table paths.
    """
    from gridline.schema import WAREHOUSE_SCHEMAS

    paths = {}
    for name, schema in WAREHOUSE_SCHEMAS.items():
        path = f"{root.rstrip('/')}/{name}"
        # One file without rows keeps the columns; partition folders would leave nothing to read them from.
        spark.createDataFrame([], schema).coalesce(1).write.mode("overwrite" if reset else "ignore").parquet(path)
        paths[name] = path
    return paths


def init_season_stores(spark: SparkSession, root: str, seasons: Iterable[int], schemas: Mapping[str, StructType]) -> None:
    """Create the stores of ``seasons``: for every table one file without rows, in the season's partition.

    A table that exists is kept. Loads add their own ``load=<run key>`` folders beside ``load=none``.
    """

    def create(season: int, table: str) -> None:
        columns = StructType([f for f in schemas[table].fields if f.name != "season"])
        path = f"{root.rstrip('/')}/{table}/load=none/season={season}"
        spark.createDataFrame([], columns).coalesce(1).write.mode("ignore").parquet(path)

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda x: create(*x), product(seasons, schemas)))
