"""Pit-stop strategy: training table, weighted random forest, scoring and advice.

The training table crosses each finisher's lap with every weather sample of
its session, so a session with 90 samples multiplies its laps by 90. The
table itself is offered as a DataFrame, but fitting never materialises that
fan-out: weather samples are first counted per (session, track temperature,
rain) and each lap meets those counts, and identical feature rows are then
collapsed with their weight multiplied by the count. The weighted likelihood
and the weighted AUC are unchanged; only the forest's bootstrap sees
collapsed rows.

A forest tells at most 64 values of a feature apart. Features with more values
are cut into as many bins before the fan-out, and the saved model cuts what it
scores at the same places, so rows that no tree can tell apart are one row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridline import functions as G
from gridline.operators import star
from gridline.session import shared_dir
from gridline.sources import markers

Warehouse = Mapping[str, DataFrame]
# For each feature with more values than bins: where its second and later bins begin.
Cuts = Mapping[str, Sequence[float]]

FEATURES = (
    "lap_number", "tyre_life", "track_temp", "rainfall", "is_soft", "is_medium", "is_hard", "position_delta",
)
TREES = 100
SEED = 42
MAX_DEPTH = 12
MAX_BINS = 64
# Memory for node statistics per pass: more nodes split per pass over the data.
NODE_MEMORY_MB = 1024
# The forest keeps some 1.5 KB a row, as each tree has its own count and place of it; a task reads this many rows.
ROWS_PER_TASK = 200_000
MIN_TASKS = 16
MIN_POSITIVES = 5
GAIN_CLIP = 10
FINISHED = "Finished"


def _finisher_laps(wh: Warehouse) -> DataFrame:
    """Laps of finishers with the result fields the features need (inner join on session and driver)."""
    l = wh["laps"].where(F.col("tyre_life").isNotNull() & F.col("position").isNotNull()).select(
        F.col("id").alias("lap_id"), "session_id", "driver_id", "lap_number", "tyre_life", "compound",
        F.col("position").alias("lap_position"), "pit_in_time",
    )
    r = wh["results"].where((F.col("status") == FINISHED) & F.col("position").isNotNull()).select(
        "session_id", "driver_id", F.col("position").alias("final_position"), "grid_position",
        "classified_position",
    )
    return l.join(r, ["session_id", "driver_id"], "inner").select(
        "lap_id", "session_id", "lap_number", "tyre_life",
        G.one_hot("compound", "SOFT").alias("is_soft"),
        G.one_hot("compound", "MEDIUM").alias("is_medium"),
        G.one_hot("compound", "HARD").alias("is_hard"),
        (F.col("final_position") - F.col("lap_position")).alias("position_delta"),
        (F.col("grid_position") - G.to_int("classified_position")).alias("total_race_gain"),
        F.col("pit_in_time").isNotNull().cast("int").alias("pitted"),
    )


def _weights(df: DataFrame) -> tuple[Column, float | None, float | None]:
    """The opportunity weight column and the observed range of the clipped gain."""
    g = G.clip("total_race_gain", -GAIN_CLIP, GAIN_CLIP)
    lo, hi = df.agg(F.min(g), F.max(g)).first()
    if lo is None:
        return F.lit(None).cast("double"), None, None
    weight = F.lit(0.1) + F.lit(1.9) * (g - F.lit(float(lo))) / F.lit(float(hi) - float(lo) + 1e-6)
    return F.when(g.isNotNull(), weight).cast("double"), lo, hi


def _sample_counts(wh: Warehouse) -> DataFrame:
    """Weather samples counted per (session, track temperature, rain flag); NULL track temperature excluded."""
    w = wh["weather"].where(F.col("track_temp").isNotNull() & F.col("session_id").isNotNull())
    return w.groupBy("session_id", "track_temp", F.col("rainfall").cast("int").alias("rainfall")).agg(
        F.count(F.lit(1)).alias("samples")
    )


def training_set(wh: Warehouse) -> DataFrame:
    """One row per finisher's lap and weather sample of its session, with features, label and weight."""
    laps = _finisher_laps(wh)
    w = wh["weather"].where(F.col("track_temp").isNotNull()).select(
        F.col("id").alias("weather_id"), "session_id", "track_temp", F.col("rainfall").cast("int").alias("rainfall")
    )
    rows = laps.join(w, "session_id", "inner")
    # The clipped gain's range over all rows equals its range over laps that meet any sample.
    weight, _, _ = _weights(laps.join(_sample_counts(wh).select("session_id").distinct(), "session_id", "left_semi"))
    return rows.select(
        "lap_id", "weather_id", "lap_number", "tyre_life", "track_temp", "rainfall", "is_soft", "is_medium",
        "is_hard", "position_delta", "total_race_gain", "pitted", weight.alias("weight"),
    )


def find_cuts(wh: Warehouse) -> Cuts:
    """Cuts at equal shares of laps or weather samples, for features with more values than a forest has bins."""
    shares = [i / MAX_BINS for i in range(1, MAX_BINS)]
    cuts = {}
    temps = wh["weather"].select(G.nan_to_null("track_temp").alias("track_temp"))
    for rows, names in ((_finisher_laps(wh), ("lap_number", "tyre_life", "position_delta")), (temps, ("track_temp",))):
        counts = rows.agg(*(F.count_distinct(c).alias(c) for c in names)).first()
        wide = [c for c in names if counts[c] > MAX_BINS]
        if wide:
            found = rows.agg(*(F.percentile(c, shares).alias(c) for c in wide)).first()
            cuts |= {c: sorted(set(found[c])) for c in wide}
    return cuts


def _binned(name: str, cuts: Cuts) -> Column:
    """One value for all values of a bin: where it begins, or for the first bin a value below the first cut."""
    if name not in cuts:
        return F.col(name)
    value, starts = F.col(name).cast("double"), [cuts[name][0] - 1, *cuts[name]]
    start = F.array_max(F.filter(F.array(*map(F.lit, starts)), lambda x: x <= value))
    return F.when(F.isnan(value), value).when(value.isNotNull(), F.coalesce(start, F.lit(starts[0]))).alias(name)


def compact_training_set(wh: Warehouse, *by: str, cuts: Cuts | None = None, sessions: DataFrame | None = None) -> DataFrame:
    """Training rows collapsed to distinct (``by``, features, label, weight) with their row count ``rows``.

    Features in ``cuts`` have one value per bin. ``sessions`` gives further columns for ``by``, by session_id.
    """
    cuts = cuts or {}
    laps, counts = _finisher_laps(wh), _sample_counts(wh)
    weight, _, _ = _weights(laps.join(counts.select("session_id").distinct(), "session_id", "left_semi"))
    counts = counts.groupBy("session_id", _binned("track_temp", cuts), "rainfall").agg(F.sum("samples").alias("samples"))
    if sessions is not None:
        counts = counts.join(sessions, "session_id", "left")
    binned = {c: _binned(c, cuts) for c in cuts if c != "track_temp"}
    return laps.withColumns(binned).join(counts, "session_id", "inner").select(
        *by, *FEATURES, "pitted", weight.alias("weight"), "samples"
    ).groupBy(*by, *FEATURES, "pitted", "weight").agg(F.sum("samples").cast("bigint").alias("rows"))


def pipeline(features: Sequence[str] = FEATURES, cuts: Cuts | None = None) -> Pipeline:
    """The untrained model; it cuts the features in ``cuts`` into bins itself."""
    wide = [c for c in features if c in (cuts or {})]
    bins = [Bucketizer(
        splitsArray=[[-float("inf"), *cuts[c], float("inf")] for c in wide], inputCols=wide,
        outputCols=[f"{c}_bin" for c in wide], handleInvalid="keep",
    )] if wide else []
    assembler = VectorAssembler(
        inputCols=[f"{c}_bin" if c in wide else c for c in features], outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label", weightCol="fit_weight", numTrees=TREES, seed=SEED,
        maxDepth=MAX_DEPTH, maxBins=MAX_BINS, maxMemoryInMB=NODE_MEMORY_MB, cacheNodeIds=True,
    )
    return Pipeline(stages=[*bins, assembler, forest])


def cuts_of(model: PipelineModel) -> Cuts:
    """Where a fitted model cuts its features into bins."""
    return {name: splits[1:-1] for stage in model.stages if isinstance(stage, Bucketizer)
            for name, splits in zip(stage.getInputCols(), stage.getSplitsArray())}


def fit_rows(compact: DataFrame) -> DataFrame:
    """Complete rows ready for fitting, one per distinct features and label: label as double, weight over all its rows."""
    # As decimals the weights add up to the same sum in any order, and the same rows give the same forest.
    weight = F.sum((F.col("weight") * F.col("rows")).cast("decimal(28,12)")).cast("double")
    complete = compact.na.drop(subset=[*FEATURES, "weight"]).groupBy(*FEATURES, "pitted").agg(
        weight.alias("fit_weight"), F.sum("rows").alias("rows"))
    return complete.select(*FEATURES, F.col("pitted").cast("double").alias("label"), "fit_weight", "rows", "pitted")


def dealt(rows: DataFrame) -> DataFrame:
    """Rows to fit, dealt out in a fixed order over as many tasks as their number asks for."""
    tasks = max(MIN_TASKS, -(-rows.count() // ROWS_PER_TASK))
    return rows.repartition(tasks, *FEATURES).sortWithinPartitions(*FEATURES, "label")


def check_trainable(compact: DataFrame) -> tuple[int, int]:
    """(all rows, positive rows) of the training table; refuses an empty set or fewer than 5 positives."""
    total, positives = compact.agg(
        F.coalesce(F.sum("rows"), F.lit(0)), F.coalesce(F.sum(F.when(F.col("pitted") == 1, F.col("rows"))), F.lit(0))
    ).first()
    if total == 0:
        raise ValueError("pit training set is empty; no model fitted")
    if positives < MIN_POSITIVES:
        raise ValueError(f"pit training set has {positives} pitted rows, fewer than {MIN_POSITIVES}; no model fitted")
    return int(total), int(positives)


def fit(compact: DataFrame, cuts: Cuts | None = None) -> PipelineModel:
    """The model of collapsed training rows, whose features were binned at ``cuts``."""
    compact = compact.persist()
    check_trainable(compact)
    model = pipeline(cuts=cuts).fit(dealt(fit_rows(compact)))
    compact.unpersist()
    return model


def fit_warehouse(wh: Warehouse) -> PipelineModel:
    """The model of all training rows of a warehouse."""
    cuts = find_cuts(wh)
    return fit(compact_training_set(wh, cuts=cuts), cuts)


def load_or_fit(
    spark: SparkSession, path: str, wh: Callable[[], Warehouse], refit: bool = False
) -> tuple[PipelineModel, bool]:
    """The model saved at ``path``, or, if there is none, a new fit saved there. Returns (model, fitted_now).

    The warehouse is only read for a fit. A saved model that can't be read raises an error and stays as it is.
    """
    if not refit and markers.exists(spark, path):
        return PipelineModel.load(path), False
    model = fit_warehouse(wh())
    model.write().overwrite().save(path)
    return PipelineModel.load(path), True


def pit_probability(scored: DataFrame) -> Column:
    return vector_to_array(scored["probability"])[1]


def weighted_auc(model: PipelineModel, rows: DataFrame) -> float:
    """Area under the ROC curve of the pit probability, by weight; equal scores count half."""
    return BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="label", weightCol="fit_weight", metricName="areaUnderROC", numBins=0
    ).evaluate(model.transform(rows).select("label", "fit_weight", "probability"))


def _late_sessions(wh: Warehouse) -> DataFrame:
    """Sessions on the latest quarter, rounded up, of the dates that have complete training rows."""
    laps = _finisher_laps(wh).na.drop(subset=["lap_number", "position_delta", "total_race_gain"])
    samples = _sample_counts(wh).na.drop(subset=["track_temp", "rainfall"])
    dates = wh["sessions"].groupBy(F.col("id").alias("session_id")).agg(F.max("date").alias("date"))
    known = dates.where(F.col("date").isNotNull()).join(laps, "session_id", "left_semi").join(
        samples, "session_id", "left_semi").select("date").distinct()
    held = -(-known.count() // 4)
    first = known.orderBy(F.desc("date")).offset(held - 1).first() if held else None
    return dates.where(F.lit(False) if first is None else F.col("date") >= F.lit(first["date"])).select("session_id")


def split_by_date(wh: Warehouse, cuts: Cuts | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows to fit on, and rows held out: those of the latest quarter of the session dates, rounded up.

    Whole dates move together, so copies of a session never lie on both sides.
    Rows of sessions without a date are fitted.
    """
    late = _late_sessions(wh).withColumn("late", F.lit(True))
    shared_dir(late.sparkSession)
    # Written once: both sides and both models read it, and the same rows must give the same forest.
    rows = compact_training_set(wh, "late", cuts=cuts, sessions=late).na.drop(subset=[*FEATURES, "weight"]).checkpoint()
    return rows.where(F.col("late").isNull()).drop("late"), rows.where("late").drop("late")


def evaluate_holdout(wh: Warehouse) -> DataFrame:
    """How well forests predict pit stops of later sessions, with and without the final position.

    The final position is known only after the race, so what the second forest
    lacks on held-out rows is what that feature gives away. One row per model:
    rows and pitted rows on both sides, and the weighted AUC of each side (NULL
    where a side holds one label only). Saved models are left alone.
    """
    late = _late_sessions(wh)
    cuts = find_cuts({**wh, **{t: wh[t].join(late, "session_id", "left_anti") for t in ("laps", "weather")}})
    fitted, held = split_by_date(wh, cuts)
    check_trainable(fitted)
    sides = [dealt(fit_rows(side)).persist() for side in (fitted, held)]
    counts = []
    for side in sides:
        total, pitted = side.agg(F.sum("rows"), F.sum(F.when(F.col("pitted") == 1, F.col("rows")))).first()
        counts += [int(total or 0), int(pitted or 0)]
    report = []
    for name, features in (("all_features", FEATURES), ("no_final_position", FEATURES[:-1])):
        model = pipeline(features, cuts).fit(sides[0])
        areas = [weighted_auc(model, side) if 0 < pitted < total else None
                 for side, total, pitted in zip(sides, counts[::2], counts[1::2])]
        report.append((name, *counts, *areas))
    for side in sides:
        side.unpersist()
    return wh["laps"].sparkSession.createDataFrame(
        report, "model string, fit_rows bigint, fit_positive bigint, holdout_rows bigint, holdout_positive bigint, "
        "fit_auc double, holdout_auc double")


def summary(model: PipelineModel, compact: DataFrame) -> DataFrame:
    """One row: training rows, positive rows, trees, feature names and weighted training AUC."""
    rows = fit_rows(compact).persist()
    auc = weighted_auc(model, rows)
    return rows.agg(
        F.sum("rows").cast("bigint").alias("training_rows"),
        F.coalesce(F.sum(F.when(F.col("pitted") == 1, F.col("rows"))), F.lit(0)).cast("bigint").alias("positive_rows"),
    ).select(
        "training_rows", "positive_rows", F.lit(TREES).cast("int").alias("trees"),
        F.lit(",".join(FEATURES)).alias("features"), F.lit(float(auc)).alias("train_auc"),
    )


def race_states(wh: Warehouse) -> DataFrame:
    """One state per lap with lap number, tyre life and position, whose session has weather and whose
    driver has a result with a position in that session."""
    l = wh["laps"].where(
        F.col("lap_number").isNotNull() & F.col("tyre_life").isNotNull() & F.col("position").isNotNull()
    )
    sw = star.session_weather(wh).select(
        F.col("session_key").alias("session_id"), "track_temp", F.coalesce("rainfall", F.lit(0)).alias("rainfall")
    )
    # One finishing position per (session, driver) keeps one state per lap, even with repeated results rows.
    r = wh["results"].where(F.col("position").isNotNull()).groupBy("session_id", "driver_id").agg(
        F.min_by("position", F.col("id")).alias("final_position")
    )
    return l.join(sw, "session_id", "inner").join(r, ["session_id", "driver_id"], "inner").select(
        F.col("id").alias("lap_id"), "lap_number", "tyre_life", "track_temp", "rainfall",
        G.one_hot("compound", "SOFT").alias("is_soft"),
        G.one_hot("compound", "MEDIUM").alias("is_medium"),
        G.one_hot("compound", "HARD").alias("is_hard"),
        (F.col("final_position") - F.col("position")).alias("position_delta"),
    )


def score(model: PipelineModel, states: DataFrame, key: str = "lap_id") -> DataFrame:
    """Pit probability and advice per state."""
    scored = model.transform(states)
    p = pit_probability(scored)
    return scored.select(key, p.alias("p_pit")).select(key, "p_pit", G.advice("p_pit").alias("advice"))
