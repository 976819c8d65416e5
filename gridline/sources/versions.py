"""A warehouse published as versions: readers get all tables of one version, never half of a load or merge.

Tables are written to folders of their own under ``<root>/_data`` and are never
changed. A version is one small marker under ``<root>/_versions`` that lists the
folders of every table; it is created last, and in one step. A run that stops
before leaves folders that no version names.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridline.sources import markers


def _marker(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/_versions/{version}"


def latest_version(spark: SparkSession, root: str) -> int:
    """Number of the newest version under ``root``; 0 if there is none. Versions are numbered without gaps."""
    low, step = 0, 1
    while markers.exists(spark, _marker(root, low + step)):
        low, step = low + step, 2 * step
    while step > 1:
        step //= 2
        if markers.exists(spark, _marker(root, low + step)):
            low += step
    return low


def publish(
    spark: SparkSession,
    root: str,
    tables: Mapping[str, DataFrame],
    appended: Mapping[str, DataFrame] | None = None,
    base: int | None = None,
    on_written: Callable[[str], None] | None = None,
    written: Mapping[str, str] | None = None,
) -> int:
    """Publish the next version and return its number.

    ``tables`` are written whole; rows of ``appended`` tables follow those of version
    ``base`` (by default the latest), whose other tables are taken over as they are. With
    ``base`` 0 the version holds nothing else. Fails if another run published meanwhile,
    as its rows would be lost. ``on_written`` is called after each table, for progress reporting.
    ``written`` names the folders of tables that exist already; they join the version as they are.
    """
    newest = latest_version(spark, root)
    base = newest if base is None else base
    manifest = json.loads(markers.read(spark, _marker(root, base))) if base else {}
    for name, path in (written or {}).items():
        manifest[name] = {"paths": [path], "schema": spark.read.parquet(path).schema.json()}
    for name, df in [*tables.items(), *(appended or {}).items()]:
        path = f"{root.rstrip('/')}/_data/{name}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        earlier = manifest[name]["paths"] if name in manifest and name not in tables else []
        manifest[name] = {"paths": [*earlier, path], "schema": df.schema.json()}
        if on_written is not None:
            on_written(name)
    if not markers.write(spark, _marker(root, newest + 1), json.dumps(manifest)):
        raise RuntimeError(f"another run published version {newest + 1} of {root}")
    return newest + 1


def read_version(spark: SparkSession, root: str, version: int | None = None) -> dict[str, DataFrame]:
    """All tables of one version, by default the latest; none if nothing was published."""
    version = latest_version(spark, root) if version is None else version
    if not version:
        return {}
    manifest = json.loads(markers.read(spark, _marker(root, version)))
    return {name: spark.read.schema(StructType.fromJson(json.loads(t["schema"]))).parquet(*t["paths"]) for name, t in manifest.items()}
