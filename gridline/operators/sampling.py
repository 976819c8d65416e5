"""Stride sampling: keep every n-th sample of each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def stride_sample(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int = 1) -> DataFrame:
    """Number rows 0, 1, 2, ... within each group of ``keys`` in ``order``; keep multiples of ``n``.

    Rows with a NULL key are dropped. The window is partitioned by the group
    key (a lap), so each partition holds one lap's samples.
    """
    if n < 1:
        raise ValueError("stride must be at least 1")
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    w = Window.partitionBy(*keys).orderBy(*order)
    numbered = df.where(cond).withColumn("sample_index", (F.row_number().over(w) - 1).cast("int"))
    return numbered.where(F.col("sample_index") % n == 0) if n > 1 else numbered


def stride_sample_telemetry(telemetry: DataFrame, n: int = 4) -> DataFrame:
    """Every n-th sample of each lap, in order of date (NULL last) then id."""
    out = stride_sample(
        telemetry.select("id", "lap_id", "date"), ["lap_id"], [F.col("date").asc_nulls_last(), F.col("id")], n
    )
    return out.select("id", "lap_id", "sample_index")
