"""Removing rows of a warehouse together with everything that refers to them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridline.operators.audit import duplicate_session_loads
from gridline.operators.merge import parents_first
from gridline.schema import TableSpec


def repeated_loads(wh: Mapping[str, DataFrame]) -> DataFrame:
    """Ids of sessions that were loaded before under a smaller id."""
    loads = duplicate_session_loads(wh).select("first_id", F.explode("session_ids").alias("id"))
    return loads.where("id <> first_id").select("id")


def purge(
    wh: Mapping[str, DataFrame], removed: Mapping[str, DataFrame], specs: Sequence[TableSpec], out_root: str
) -> DataFrame:
    """Write the tables of ``wh`` under ``out_root`` without the rows that ``removed`` names, nor their descendants.

    ``removed`` maps a table to the ids that go. A row goes too if any of its foreign keys
    names a row that went, down to the last table; a reference that is NULL or names no
    row removes nothing. Ids that go are written per table under ``_removed``.
    Returns one row per table: table_name, rows_kept and rows_removed.
    """
    spark = next(iter(wh.values())).sparkSession
    gone: dict[str, DataFrame] = {}
    report = []
    for spec in parents_first([s for s in specs if s.name in wh]):
        df = wh[spec.name]
        lost = [removed[spec.name].select("id")] if spec.name in removed else []
        lost += [df.join(gone[fk.parent].withColumnRenamed("id", fk.column), fk.column, "left_semi").select("id")
                 for fk in spec.foreign_keys if fk.parent in gone]
        if lost:
            path = f"{out_root}/_removed/{spec.name}"
            reduce(DataFrame.union, lost).distinct().write.mode("overwrite").parquet(path)
            gone[spec.name] = spark.read.schema("id long").parquet(path)
            df = df.join(gone[spec.name], "id", "left_anti").select(df.columns)
        path = f"{out_root}/{spec.name}"
        df.write.mode("overwrite").partitionBy("season").parquet(path)
        n = F.count("*")
        kept = spark.read.schema(df.schema).parquet(path).agg(n.alias("rows_kept"), (-n).alias("rows_removed"))
        before = wh[spec.name].agg(F.lit(0).cast("long").alias("rows_kept"), n.alias("rows_removed"))
        report.append(kept.unionByName(before).agg(
            F.sum("rows_kept").alias("rows_kept"), F.sum("rows_removed").alias("rows_removed"),
        ).select(F.lit(spec.name).alias("table_name"), "rows_kept", "rows_removed"))
    return reduce(DataFrame.unionByName, report)
