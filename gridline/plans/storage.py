"""Publishing a warehouse: Parquet export (typed or text) and catalog tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from gridline.schema import WAREHOUSE_TABLES
from gridline.session import new_work_dir
from gridline.sources.sinks import save_warehouse, write_warehouse
from gridline.sources.warehouse import read_warehouse

DEFAULT_DATABASE = "racing_warehouse"


def export_warehouse_parquet(
    spark: SparkSession, root: str, out_root: str | None = None, as_text: bool = False
) -> DataFrame:
    """Write the eight warehouse tables to ``<out_root>/<table>``; rows written per table."""
    target = out_root or new_work_dir(spark, "export")
    return write_warehouse(read_warehouse(spark, root, WAREHOUSE_TABLES), target, as_text=as_text)


def publish_warehouse_catalog(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Replace the catalog tables of ``database`` with the warehouse tables; row counts read back.

    A database created here gets a fresh folder in the catalog's own warehouse;
    the tables of an existing one are replaced.
    """
    location = None
    if not spark.catalog.databaseExists(database):
        location = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{database}-{uuid.uuid4().hex}.db"
    return save_warehouse(spark, read_warehouse(spark, root, WAREHOUSE_TABLES), database, location)
