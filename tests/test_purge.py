"""Removing repeated session loads with everything that hangs on them."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from gridline.operators.purge import purge
from gridline.schema import ForeignKey, TableSpec


def test_rows_go_by_any_of_their_keys(spark, scratch):
    # Made-up tables: a child with two parents, one reference to nothing and one that is empty.
    wh = {"a": spark.createDataFrame([(1, 1), (2, 1)], "id long, season int"),
          "b": spark.createDataFrame([(1, 1), (2, 1)], "id long, season int"),
          "c": spark.createDataFrame([(1, 1, 1, 2), (2, 1, 2, 1), (3, 1, 2, 2), (4, 1, None, 9)], "id long, season int, a_id long, b_id long")}
    specs = [TableSpec("c", foreign_keys=(ForeignKey("a_id", "a"), ForeignKey("b_id", "b"))), TableSpec("a"), TableSpec("b")]
    gone = {t: wh[t].where("id = 1").select("id") for t in "ab"}
    report = {r["table_name"]: (r["rows_kept"], r["rows_removed"]) for r in purge(wh, gone, specs, scratch).collect()}
    assert report == {"a": (1, 1), "b": (1, 1), "c": (2, 2)}
    assert {r[0] for r in spark.read.parquet(f"{scratch}/c").select("id").collect()} == {3, 4}
