"""Reading warehouse tables and landed feeds.

Tables are read with ``spark.read.parquet`` so that column pruning and
predicate pushdown reach the scan. A table stored as text (every column a
string, as a text export writes it) is brought back to its declared types
with lenient casts, so every job accepts typed and all-text input alike.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from gridline import functions as G
from gridline.schema import FEED_SCHEMAS, FEED_TABLES, WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES
from gridline.sources import markers

# Where a table lives under a root: one Parquet file or directory per table.
FILE_LAYOUT = "{root}/{table}.parquet"
DIRECTORY_LAYOUT = "{root}/{table}"


def table_path(root: str, table: str, layout: str = FILE_LAYOUT) -> str:
    return layout.format(root=root.rstrip("/"), table=table)


def lenient_cast(c: Column, target: DataType) -> Column:
    """Cast ``c`` to ``target`` leniently: unparsable values become NULL."""
    if isinstance(target, LongType):
        return G.to_long(c)
    if isinstance(target, IntegerType):
        return G.to_int(c)
    if isinstance(target, DoubleType):
        return G.to_double(c)
    if isinstance(target, BooleanType):
        return G.to_bool(c)
    if isinstance(target, (TimestampNTZType, TimestampType)):
        return G.to_timestamp_ntz(c)
    if isinstance(target, StringType):
        return c.cast("string")
    return c.try_cast(target)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Bring ``df`` to ``schema``: matching columns pass through, others are cast leniently.

    Columns the schema does not name are kept at the end; declared columns that
    are absent become NULL of their type.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif present[f.name] == f.dataType:
            cols.append(F.col(f.name))
        else:
            cols.append(lenient_cast(F.col(f.name), f.dataType).alias(f.name))
    extra = [F.col(n) for n in df.columns if n not in schema.fieldNames()]
    return df.select(*cols, *extra)


def resolve_layout(spark: SparkSession, root: str, table: str, layout: str | None) -> str:
    """``layout`` if given; else ``<root>/<table>.parquet`` when it exists, otherwise ``<root>/<table>/``."""
    if layout is not None:
        return layout
    return FILE_LAYOUT if markers.exists(spark, table_path(root, table, FILE_LAYOUT)) else DIRECTORY_LAYOUT


def read_table(spark: SparkSession, root: str, table: str, layout: str | None = None) -> DataFrame:
    """One warehouse table, conformed to its declared schema (typed or all-text input)."""
    df = spark.read.parquet(table_path(root, table, resolve_layout(spark, root, table, layout)))
    return conform(df, WAREHOUSE_SCHEMAS[table])


def read_warehouse(
    spark: SparkSession,
    root: str,
    tables: Iterable[str] = WAREHOUSE_TABLES,
    layout: str | None = None,
) -> dict[str, DataFrame]:
    """The named warehouse tables as lazy DataFrames keyed by table name.

    Without ``layout`` each table is found as ``<root>/<table>.parquet`` or ``<root>/<table>/``.
    """
    return {t: read_table(spark, root, t, layout) for t in tables}


def read_feed(spark: SparkSession, root: str, feed: str, layout: str | None = None) -> DataFrame:
    """One landed feed read with its declared schema (no inference)."""
    path = table_path(root, feed, resolve_layout(spark, root, feed, layout))
    return spark.read.schema(FEED_SCHEMAS[feed]).parquet(path)


def read_feeds(spark: SparkSession, root: str, layout: str | None = None) -> dict[str, DataFrame]:
    return {f: read_feed(spark, root, f, layout) for f in FEED_TABLES}


def find_sources(spark: SparkSession, root: str, apart: Iterable[str] = ()) -> dict[str, list[str]]:
    """Stores in the folders under ``root``, by ascending name, with the warehouse tables that each has.

    Folders without a table, and those named in ``apart``, are no stores.
    """
    out = {}
    for name in markers.folders(spark, root):
        store = f"{root.rstrip('/')}/{name}"
        held = [t for t in WAREHOUSE_TABLES if any(markers.exists(spark, table_path(store, t, x)) for x in (FILE_LAYOUT, DIRECTORY_LAYOUT))]
        if held and name not in apart:
            out[name] = held
    return out


def read_sources(
    spark: SparkSession,
    roots: Iterable[str],
    tables: Iterable[str] = WAREHOUSE_TABLES,
    layout: str | None = None,
) -> dict[str, DataFrame]:
    """Several stores read as one warehouse, each row tagged with ``source_rank``.

    The rank is the position of its root in sorted order, which sets merge
    priority between stores holding the same season; every table is one
    multi-path read, so Spark plans one scan per table, not one per store.
    A table that a store lacks counts as empty there.
    """
    ordered = sorted(set(roots))
    out = {}
    for t in tables:
        paths = [table_path(r, t, resolve_layout(spark, r, t, layout)) for r in ordered]
        held = [(i, p) for i, p in enumerate(paths) if markers.exists(spark, p)]
        if not held:
            out[t] = spark.createDataFrame([], WAREHOUSE_SCHEMAS[t]).withColumn("source_rank", F.lit(None).cast("int"))
            continue
        df = spark.read.parquet(*[p for _, p in held])
        rank = F.lit(None).cast("int")
        file_path = F.col("_metadata.file_path")
        for i, p in reversed(held):
            q = markers.qualify(spark, p)
            rank = F.when((file_path == q) | file_path.startswith(q + "/"), F.lit(i)).otherwise(rank)
        out[t] = conform(df.withColumn("source_rank", rank), WAREHOUSE_SCHEMAS[t])
    return out
