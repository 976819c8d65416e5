"""Association rules over lap conditions.

Pipeline: lap context (laps with the session's weather summary and the
driver's result) -> baskets of condition items -> frequent itemsets -> rules.

Itemsets of one set of baskets are mined with FP-growth. Rules for every
member of every dimension are mined in one job instead: laps are first grouped
into distinct item lists with their number, and the subsets of each list are
counted per member. A basket holds at most one item of each of eight families,
so a list has at most 255 subsets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridline import functions as G
from gridline.operators import star
from gridline.session import shared_dir

Warehouse = Mapping[str, DataFrame]

# Item labels of the lap-condition vocabulary (one family per line).
TYRE_LIFE_ITEMS = ("Tyre_Life: < 5", "Tyre_Life: 5-15", "Tyre_Life: > 15")
TRACK_TEMP_ITEMS = ("Track_Temp: < 25C", "Track_Temp: 25-40C", "Track_Temp: > 40C")
PERSONAL_BEST_ITEMS = ("Personal Best: True", "Personal Best: False")
RAINFALL_ITEMS = ("Rainfall: Yes", "Rainfall: No")
PODIUM_ITEMS = ("Podium Finish: True", "Podium Finish: False")
POINTS_ITEMS = ("Points Scored: True", "Points Scored: False")
GAIN_ITEMS = ("Position Gained: True", "Position Gained: False")

TARGETS = {
    "personal_best": "Personal Best: True",
    "podium": "Podium Finish: True",
    "points": "Points Scored: True",
    "position_gained": "Position Gained: True",
}


def lap_context(wh: Warehouse, team_names: Sequence[str] | None = None) -> DataFrame:
    """Known-compound laps of existing sessions with session weather and the driver's result.

    ``team_names`` keeps only laps whose result names a team with one of those
    exact names. A lap with no result keeps one row with NULL result fields.
    """
    return _keyed_context(wh, team_names).drop("session_id", "driver_id", "team_id")


def _keyed_context(wh: Warehouse, team_names: Sequence[str] | None = None) -> DataFrame:
    """The lap context with the session, driver and team it belongs to."""
    l = wh["laps"]
    sessions = wh["sessions"].select(F.col("id").alias("session_id")).distinct()
    laps = (
        l.where(l.compound.isNotNull() & (l.compound != "UNKNOWN"))
        .select(F.col("id").alias("lap_id"), "session_id", "driver_id",
                F.col("personal_best").alias("is_personal_best"), "compound", "tyre_life")
        .join(sessions, "session_id", "left_semi")
    )
    weather = star.session_weather(wh).withColumnRenamed("session_key", "session_id")
    r = wh["results"]
    results = r.select(
        "session_id", "driver_id", "team_id",
        r.position.alias("classified_position"), r.points.alias("points_scored"),
        (r.grid_position - r.position).alias("position_gain"),
    )
    how = "left"
    if team_names is not None:
        teams = wh["teams"].where(F.col("name").isin(list(team_names))).select(F.col("id").alias("team_id")).distinct()
        results = results.join(teams, "team_id", "left_semi")
        how = "inner"
    ctx = laps.join(weather, "session_id", "left").join(results, ["session_id", "driver_id"], how)
    return ctx.select(
        "lap_id", "is_personal_best", "compound", "tyre_life", "rainfall", "track_temp",
        "classified_position", "points_scored", "position_gain", "session_id", "driver_id", "team_id",
    )


def _pair(cond: Column, value: Column, yes: str, no: str) -> Column:
    """``yes`` when the condition holds, ``no`` when it fails on a non-NULL value."""
    return F.when(cond, F.lit(yes)).when(value.isNotNull(), F.lit(no))


def baskets(ctx: DataFrame, keys: Sequence[str] = ("lap_id",)) -> DataFrame:
    """``keys`` and the condition items of each lap; an item is omitted when its input is NULL."""
    c = F.col
    items = F.array(
        F.when(c("compound").isNotNull(), F.concat(F.lit("Compound: "), c("compound"))),
        G.band("tyre_life", 5, 15, TYRE_LIFE_ITEMS),
        _pair(c("is_personal_best"), c("is_personal_best"), *PERSONAL_BEST_ITEMS),
        _pair(c("rainfall") > 0, c("rainfall"), *RAINFALL_ITEMS),
        G.band("track_temp", 25, 40, TRACK_TEMP_ITEMS),
        _pair(c("classified_position") <= 3, c("classified_position"), *PODIUM_ITEMS),
        _pair(c("points_scored") > 0, c("points_scored"), *POINTS_ITEMS),
        _pair(c("position_gain") > 0, c("position_gain"), *GAIN_ITEMS),
    )
    return ctx.select(*keys, F.array_sort(F.array_distinct(F.array_compact(items))).alias("items"))


def frequent_itemsets(basket_df: DataFrame, min_support: float, items_col: str = "items") -> tuple[DataFrame, int]:
    """Every itemset with share of baskets >= ``min_support`` (equality kept).

    Returns (itemsets with ``items``, ``freq``, ``support``; number of baskets).
    Items within an itemset are sorted by code point.
    """
    shared_dir(basket_df.sparkSession)
    mined = basket_df.select(F.array_distinct(F.col(items_col)).alias("items")).checkpoint()
    n = mined.count()
    if n == 0:
        return basket_df.sparkSession.createDataFrame([], "items array<string>, freq bigint, support double"), 0
    threshold = F.col("freq") / F.lit(float(n)) >= F.lit(float(min_support))
    # Mined just under the threshold, as FP-growth rounds its least count up; the exact test follows.
    model = FPGrowth(itemsCol="items", minSupport=max(min_support * (1 - 1e-9), 0.0)).fit(mined)
    counted = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint"))
    out = counted.where(threshold).select("items", "freq", (F.col("freq") / F.lit(float(n))).alias("support"))
    return out, n


def association_rules(
    itemsets: DataFrame, n: int | Column, min_confidence: float, by: Sequence[str] = ()
) -> DataFrame:
    """Every rule A -> C splitting a frequent itemset of two or more items, consequents of any size.

    support = s(A u C), confidence = s(A u C) / s(A), lift = confidence / s(C).
    Subsets of a frequent itemset are frequent, so both lookups always hit.
    Itemsets mined separately per value of the ``by`` columns give separate
    rules; ``n``, the number of baskets, may then be a column.
    """
    total = n.cast("double") if isinstance(n, Column) else F.lit(float(n))
    splits = itemsets.where(F.size("items") >= 2).select(
        *by, "items", "freq", total.alias("n"),
        F.explode(F.expr("sequence(1, cast(pow(2, size(items)) as int) - 2)")).alias("m"),
    ).select(
        *by,
        F.expr("filter(items, (x, i) -> (shiftright(m, i) & 1) = 1)").alias("a"),
        F.expr("filter(items, (x, i) -> (shiftright(m, i) & 1) = 0)").alias("c"),
        "freq", "n",
    )
    fa = itemsets.select(*by, F.col("items").alias("a"), F.col("freq").alias("freq_a"))
    fc = itemsets.select(*by, F.col("items").alias("c"), F.col("freq").alias("freq_c"))
    rules = splits.join(fa, [*by, "a"], "inner").join(fc, [*by, "c"], "inner")
    confidence = F.col("freq") / F.col("freq_a")
    return rules.select(
        *by,
        F.array_join("a", ", ").alias("antecedents"),
        F.array_join("c", ", ").alias("consequents"),
        (F.col("freq") / F.col("n")).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("freq_c") / F.col("n"))).alias("lift"),
    ).where(F.col("confidence") >= F.lit(float(min_confidence)))


def targeted_rules(rules: DataFrame, target: str | None, digits: int = 3) -> DataFrame:
    """Rules whose consequent text contains ``target`` (all when None), by unrounded lift, rounded half to even."""
    if target:
        rules = rules.where(F.col("consequents").contains(target))
    return rules.orderBy(F.col("lift").desc(), "antecedents", "consequents").select(
        "antecedents", "consequents",
        G.round_half_even("support", digits).alias("support"),
        G.round_half_even("confidence", digits).alias("confidence"),
        G.round_half_even("lift", digits).alias("lift"),
    )


def mine_rules(
    wh: Warehouse,
    min_support: float = 0.01,
    min_confidence: float = 0.1,
    target: str | None = TARGETS["personal_best"],
    team_names: Sequence[str] | None = None,
) -> DataFrame:
    """Lap-condition rules whose consequent mentions ``target``, ranked by lift."""
    itemsets, n = frequent_itemsets(baskets(lap_context(wh, team_names)), min_support)
    if n == 0:
        return itemsets.sparkSession.createDataFrame(
            [], "antecedents string, consequents string, support double, confidence double, lift double"
        )
    return targeted_rules(association_rules(itemsets, n, min_confidence), target)


def rules_by_slice(
    wh: Warehouse, min_support: float = 0.01, min_confidence: float = 0.1, target: str = TARGETS["personal_best"]
) -> DataFrame:
    """Rules whose consequent contains ``target``, mined separately for each member of each slice dimension.

    Dimensions are those of ``star.slice_members``. Shares count that member's
    baskets only, and a basket without a name in a dimension is left out there.
    """
    shared_dir(wh["laps"].sparkSession)
    keys = ["session_id", "driver_id", "team_id"]
    alike = baskets(_keyed_context(wh), keys).groupBy(*keys, "items").agg(F.count("*").alias("laps")).checkpoint()
    slice_of = ["dimension", "member"]
    lists = None
    for key, members in star.slice_members(wh).items():
        part = alike.join(members, alike[key] == members["key"]).select(*slice_of, "items", "laps")
        lists = part if lists is None else lists.unionByName(part)
    lists = lists.groupBy(*slice_of, "items").agg(F.sum("laps").alias("laps")).checkpoint()
    totals = lists.groupBy(*slice_of).agg(F.sum("laps").alias("total"))
    subsets = lists.where(F.size("items") > 0).select(
        *slice_of, "items", "laps", F.explode(F.expr("sequence(1, cast(pow(2, size(items)) as int) - 1)")).alias("m")
    ).select(*slice_of, F.expr("filter(items, (x, i) -> (shiftright(m, i) & 1) = 1)").alias("items"), "laps")
    itemsets = subsets.groupBy(*slice_of, "items").agg(F.sum("laps").alias("freq")).join(totals, slice_of)
    itemsets = itemsets.where(F.col("freq") / F.col("total") >= F.lit(float(min_support))).checkpoint()
    rules = association_rules(itemsets, F.col("total"), min_confidence, slice_of)
    return rules.where(F.col("consequents").contains(target))
