"""Slice, dice and pivot queries over the three racing cubes.

A cube is a fact, a path of inner joins to its dimensions, named dimensions
(labels) and measures. ``query`` groups by one label (and optionally a pivot
label), aggregates one measure with SUM, AVG or MAX, and returns the largest
cells first. Labels are grouped as stored: namesakes from different season
stores form one group and NULL is a group of its own.

Plan shape: filters on labels are applied before the aggregation; the
aggregation is partial (map side) then final; the top-k is a
``TakeOrderedAndProject``. The telemetry cube first aggregates samples per lap
(and per fact-level label), so the fact-to-fact join meets one row per lap
instead of one per sample.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridline.operators import star

Warehouse = Mapping[str, DataFrame]
AGGREGATES = ("SUM", "AVG", "MAX")


@dataclass(frozen=True)
class Cube:
    """A fact with labelled dimensions and measures.

    ``fact`` yields the fact rows with fact-level labels, measures and ``join_key``;
    ``labels`` yields ``join_key`` plus the remaining labels (inner joined).
    When ``labels`` is None the fact already carries every label.
    """

    name: str
    dimensions: Mapping[str, str]
    measures: Sequence[str]
    fact: Callable[[Warehouse], DataFrame]
    labels: Callable[[Warehouse], DataFrame] | None = None
    fact_dimensions: frozenset[str] = field(default_factory=frozenset)
    join_key: str = ""

    def describe(self) -> dict[str, list[str]]:
        """Dimensions and measures; the first of each is the default."""
        return {"dimensions": list(self.dimensions), "measures": list(self.measures)}

    def column(self, label: str) -> str:
        if label not in self.dimensions:
            raise ValueError(f"{self.name} cube has no dimension {label!r}; choose from {list(self.dimensions)}")
        return self.dimensions[label]


def _telemetry_fact(wh: Warehouse) -> DataFrame:
    t = wh["telemetry"]
    return t.where(t.lap_id.isNotNull()).select(
        t.lap_id.alias("lap_key"), t.drs, t.speed, t.rpm, t.throttle.alias("throttle_pct")
    )


RESULTS = Cube(
    name="results",
    dimensions={"Driver": "driver", "Team": "team", "Session": "session", "Event": "event",
                "Circuit": "circuit", "Year": "year"},
    measures=("points_scored", "position_gain", "laps_completed"),
    fact=star.results_star,
)

LAPS = Cube(
    name="laps",
    dimensions={"Driver": "driver", "Session": "session", "Compound": "compound",
                "Is Fresh Tyre": "fresh_tyre", "Lap Number": "lap_number", "Year": "year"},
    measures=("tyre_life", "lap_time_sec", "s1_time", "s2_time", "s3_time"),
    fact=star.laps_star,
)

TELEMETRY = Cube(
    name="telemetry",
    dimensions={"Driver": "driver", "Session": "session", "DRS Status": "drs", "Year": "year"},
    measures=("speed", "rpm", "throttle_pct"),
    fact=_telemetry_fact,
    labels=star.lap_labels,
    fact_dimensions=frozenset({"drs"}),
    join_key="lap_key",
)

CUBES: dict[str, Cube] = {c.name: c for c in (RESULTS, LAPS, TELEMETRY)}


def slice_values(values: str | Sequence[object] | None) -> list[object]:
    """Slice members from a list, or from comma-separated text (trimmed; blanks dropped)."""
    if values is None:
        return []
    if isinstance(values, str):
        return [v.strip() for v in values.split(",") if v.strip()]
    return list(values)


def _slice_condition(df: DataFrame, column: str, values: list[object]) -> Column:
    dtype = df.schema[column].dataType
    typed = [F.lit(v).try_cast(dtype) if isinstance(v, str) else F.lit(v).cast(dtype) for v in values]
    return F.col(column).isin(*typed)


def _validate(cube: Cube, by: str, measure: str, agg: str, pivot: str | None) -> None:
    if measure not in cube.measures:
        raise ValueError(f"{cube.name} cube has no measure {measure!r}; choose from {list(cube.measures)}")
    if agg.upper() not in AGGREGATES:
        raise ValueError(f"aggregate must be one of {AGGREGATES}, not {agg!r}")
    cube.column(by)
    if pivot is not None:
        cube.column(pivot)
        if pivot == by:
            raise ValueError("pivot must differ from the grouping dimension")


def _grouped_source(
    cube: Cube, wh: Warehouse, keys: list[str], measure: str, agg: str,
    slice_col: str | None, members: list[object],
) -> tuple[DataFrame, Column]:
    """Rows to group by ``keys`` and the final aggregate expression of ``measure``."""
    fact = cube.fact(wh)
    if cube.labels is None:
        df = fact
        if slice_col is not None:
            df = df.where(_slice_condition(df, slice_col, members))
        final = {"SUM": F.sum, "AVG": F.avg, "MAX": F.max}[agg](F.col(measure))
        return df, final

    # Pre-aggregate the fact per join key and fact-level label before the join.
    needed = set(keys) | ({slice_col} if slice_col else set())
    fact_keys = [cube.join_key] + sorted(needed & cube.fact_dimensions)
    if slice_col is not None and slice_col in cube.fact_dimensions:
        fact = fact.where(_slice_condition(fact, slice_col, members))
    labels = cube.labels(wh)
    if slice_col is not None and slice_col not in cube.fact_dimensions:
        labels = labels.where(_slice_condition(labels, slice_col, members))
        fact = fact.join(labels.select(cube.join_key), cube.join_key, "left_semi")
    m = F.col(measure)
    if agg == "MAX":
        partial = fact.groupBy(*fact_keys).agg(F.max(m).alias("_p"))
        final = F.max("_p")
    else:
        partial = fact.groupBy(*fact_keys).agg(F.sum(m).alias("_p"), F.count(m).alias("_n"))
        final = F.sum("_p") if agg == "SUM" else F.try_divide(F.sum("_p"), F.sum("_n"))
    return partial.join(labels, cube.join_key, "inner"), final


def query(
    cube: Cube,
    wh: Warehouse,
    by: str,
    measure: str,
    agg: str = "SUM",
    pivot: str | None = None,
    slice: tuple[str, str | Sequence[object]] | None = None,
    limit: int | None = 100,
) -> DataFrame:
    """Aggregate ``measure`` by label ``by`` (and ``pivot``), largest cells first.

    Output columns: the grouping column, the measure under its own name, then
    the pivot column. The result stays long; ``spread`` turns it wide. Ties at
    the limit are broken by the label columns ascending, NULL last.
    """
    agg = agg.upper()
    _validate(cube, by, measure, agg, pivot)
    keys = [cube.column(by)] + ([cube.column(pivot)] if pivot else [])
    slice_col, members = None, []
    if slice is not None:
        members = slice_values(slice[1])
        if members:
            slice_col = cube.column(slice[0])
    df, final = _grouped_source(cube, wh, keys, measure, agg, slice_col, members)
    out = df.groupBy(*keys).agg(final.alias(measure)).select(keys[0], measure, *keys[1:])
    out = out.orderBy(F.col(measure).desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in keys])
    return out.limit(limit) if limit is not None else out


def all_views(cube: Cube, wh: Warehouse) -> DataFrame:
    """Total, average and largest value of every measure, by each dimension and by each two of them.

    One row per view, group and measure. Values of dimensions are text; NULL is a
    group of its own. A view by one dimension has the pivot 'None'.

    Rows that agree in all dimensions are summed up once, and the views are made
    from these sums. A fact with labels of its own is summed per join key first.
    """
    dims = list(cube.dimensions.values())

    def summed(df: DataFrame, keys: list[str], values: Mapping[str, tuple[Column, Column, Column]]) -> DataFrame:
        return df.groupBy(*keys).agg(*[
            F.struct(F.sum(total).alias("total"), F.sum(n).alias("n"), F.max(largest).alias("largest")).alias(m)
            for m, (total, n, largest) in values.items()])

    raw = {m: (F.col(m).cast("double"), F.col(m).isNotNull().cast("long"), F.col(m).cast("double")) for m in cube.measures}
    again = {m: (F.col(f"{m}.total"), F.col(f"{m}.n"), F.col(f"{m}.largest")) for m in cube.measures}
    if cube.labels is None:
        cells = summed(cube.fact(wh), dims, raw)
    else:
        per_key = summed(cube.fact(wh), [cube.join_key, *sorted(cube.fact_dimensions)], raw)
        cells = summed(per_key.join(cube.labels(wh), cube.join_key), dims, again)

    def view(axis: str, pivot: str | None) -> Column:
        value = F.col(cube.column(pivot)) if pivot else F.lit(None)
        return F.struct(F.lit(axis).alias("axis"), F.col(cube.column(axis)).cast("string").alias("axis_value"),
                        F.lit(pivot or "None").alias("pivot"), value.cast("string").alias("pivot_value"))

    views = [view(axis, None) for axis in cube.dimensions] + [view(*pair) for pair in combinations(cube.dimensions, 2)]
    key = ["axis", "axis_value", "pivot", "pivot_value"]
    groups = summed(cells.select(F.inline(F.array(*views)), *cube.measures), key, again)
    measures = F.array(*[
        F.struct(F.lit(m).alias("measure"), *[F.col(f"{m}.{x}").alias(x) for x in ("total", "n", "largest")])
        for m in cube.measures])
    return groups.select(F.lit(cube.name).alias("cube"), *key, F.inline(measures)).select(
        "cube", *key, "measure", "total", F.try_divide("total", "n").alias("average"), "largest")


def podiums(
    wh: Warehouse,
    by: str,
    pivot: str | None = None,
    slice: tuple[str, str | Sequence[object]] | None = None,
    limit: int | None = 100,
) -> DataFrame:
    """Results cube: podium count (position <= 3) and mean finishing position per cell."""
    cube = RESULTS
    _validate(cube, by, cube.measures[0], "SUM", pivot)
    keys = [cube.column(by)] + ([cube.column(pivot)] if pivot else [])
    df = cube.fact(wh)
    if slice is not None:
        members = slice_values(slice[1])
        if members:
            df = df.where(_slice_condition(df, cube.column(slice[0]), members))
    out = df.groupBy(*keys).agg(
        F.sum(F.when(F.col("position") <= 3, 1).otherwise(0)).cast("bigint").alias("podiums"),
        F.avg("position").alias("avg_finish_position"),
    ).select(keys[0], "podiums", "avg_finish_position", *keys[1:])
    out = out.orderBy(
        F.col("podiums").desc(), F.col("avg_finish_position").asc_nulls_last(),
        *[F.col(k).asc_nulls_last() for k in keys],
    )
    return out.limit(limit) if limit is not None else out


def share(result: DataFrame, by: str, measure: str) -> DataFrame:
    """Each label's share of the measure over a bounded query result, ignoring any pivot.

    Meant for the capped output of ``query``: the total is a window over the
    returned rows, which are few by construction.
    """
    per_label = result.groupBy(by).agg(F.sum(measure).alias(measure))
    total = F.sum(measure).over(Window.partitionBy(F.lit(0)))
    return per_label.select(by, measure, F.try_divide(F.col(measure), F.when(total != 0, total)).alias("share"))


def spread(result: DataFrame, by: str, pivot: str, measure: str) -> DataFrame:
    """Wide form of a pivoted result for stacked charts: one column per pivot member."""
    members = [r[0] for r in result.select(pivot).distinct().orderBy(F.col(pivot).asc_nulls_last()).collect()]
    return result.groupBy(by).pivot(pivot, members).agg(F.first(measure))
