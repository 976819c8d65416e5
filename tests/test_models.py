"""Clusters and the pit model: planted structure, local optimum, held-out signal, save and reuse."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from gridline.operators import strategy, styles
from gridline.plans import strategy as pit_jobs
from gridline.plans import styles as style_jobs


def test_planted_clusters_recovered(spark):
    # Made-up driver profiles for the test: three planted speed groups and one incomplete row.
    rng = np.random.default_rng(7)
    rows = []
    for c, speed in enumerate((100.0, 150.0, 200.0)):
        for i in range(10):
            rows.append((f"d{c}-{i}", float(rng.normal(0.5, 0.01)), float(rng.normal(4, 0.1)), float(rng.normal(speed, 1))))
    rows.append(("incomplete", None, 3.0, 120.0))
    profiles = spark.createDataFrame(rows, "driver_name string, avg_brake double, avg_gear double, avg_speed double")
    out = styles.cluster_styles(profiles, ["avg_brake", "avg_gear", "avg_speed"], k=3).toPandas()
    assert len(out) == 30
    assert all(out[out.driver_name.str.startswith(f"d{c}")].cluster.eq(c).all() for c in range(3))


def test_clusters_refuse_too_few_profiles(spark):
    profiles = spark.createDataFrame([("a", 1.0, 2.0, 3.0)], "driver_name string, avg_brake double, avg_gear double, avg_speed double")
    with pytest.raises(ValueError):
        styles.cluster_styles(profiles, ["avg_brake", "avg_gear", "avg_speed"], k=2)


def test_clusters_are_a_local_optimum(spark, sf001):
    out = style_jobs.cluster_corner_styles(spark, sf001).toPandas()
    feats = ["avg_brake", "avg_gear", "avg_speed"]
    x, lab = out[feats].to_numpy(), out.cluster.to_numpy()
    centers = np.array([x[lab == c].mean(0) for c in sorted(set(lab))])
    nearest = ((x[:, None, :] - centers[None]) ** 2).sum(-1).argmin(1)
    assert (nearest == lab).all()
    assert list(centers[:, 2]) == sorted(centers[:, 2])


def test_weights_span_the_range(spark):
    df = spark.createDataFrame([(-15,), (0,), (12,), (None,)], "total_race_gain int")
    weight, _, _ = strategy._weights(df)
    got = [r[0] for r in df.select(weight).collect()]
    assert got[0] == pytest.approx(0.1, abs=1e-6)
    assert got[1] == pytest.approx(1.05, abs=1e-6)
    assert got[2] == pytest.approx(2.0, abs=1e-6)
    assert got[3] is None


def test_fit_refuses_few_positives(spark):
    compact = spark.createDataFrame(
        [(1, 5, 30.0, 0, 1, 0, 0, 1, 1, 1.0, 4)],
        "lap_number int, tyre_life int, track_temp double, rainfall int, is_soft int, is_medium int, is_hard int, "
        "position_delta int, pitted int, weight double, rows bigint")
    with pytest.raises(ValueError):
        strategy.fit(compact)


def test_pit_model_saved_reused_and_scored(spark, sf001, scratch):
    path = f"{scratch}/pit"
    first = pit_jobs.fit_pit_model(spark, sf001, path=path).first()
    assert first["trees"] == 100 and first["train_auc"] >= 0.75 and first["positive_rows"] >= 5
    model = PipelineModel.load(path)
    assert model.stages[-1].getNumTrees == 100
    again = pit_jobs.fit_pit_model(spark, sf001, path=path).first()
    assert again["training_rows"] == first["training_rows"]
    scored = pit_jobs.score_pit_states(spark, sf001, path=path)
    laps = spark.read.parquet(f"{sf001}/laps.parquet").select(
        F.col("id").alias("lap_id"), F.col("pit_in_time").isNotNull().alias("pitted"))
    means = dict(scored.join(laps, "lap_id").groupBy("pitted").agg(F.avg("p_pit")).collect())
    assert means[True] > means[False]
    bad = scored.where((F.col("p_pit") < 0) | (F.col("p_pit") > 1)).count()
    assert bad == 0


def test_pit_signal_holds_out_of_session(spark, sf001, scratch):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from gridline.sources.warehouse import read_warehouse

    wh = read_warehouse(spark, sf001, pit_jobs.PIT_TABLES)
    sessions = sorted(r[0] for r in wh["sessions"].select("id").collect())
    held = sessions[::3]
    train_wh = dict(wh, laps=wh["laps"].where(~F.col("session_id").isin(held)))
    test_wh = dict(wh, laps=wh["laps"].where(F.col("session_id").isin(held)))
    model = strategy.fit(strategy.compact_training_set(train_wh))
    rows = strategy.fit_rows(strategy.compact_training_set(test_wh))
    if rows.where(F.col("pitted") == 1).count() == 0:
        pytest.skip("no pitted laps in the held-out sessions")
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label",
                                        weightCol="fit_weight").evaluate(model.transform(rows))
    assert auc > 0.7


def test_held_out_labels_change_no_model(spark, sf001):
    from gridline.sources.warehouse import read_warehouse

    wh = read_warehouse(spark, sf001, pit_jobs.PIT_TABLES)
    rows = {r["model"]: r for r in strategy.evaluate_holdout(wh).collect()}
    assert set(rows) == {"all_features", "no_final_position"}
    assert all(0 <= r[c] <= 1 for r in rows.values() for c in ("fit_auc", "holdout_auc") if r[c] is not None)
    dates = sorted({r[0] for r in wh["sessions"].join(wh["laps"].selectExpr("session_id AS id"), "id", "left_semi").select("date").collect() if r[0]})
    # Swap the labels of the latest race alone: fits and fitted areas must stay, held-out ones must not.
    late = wh["sessions"].where(F.col("date") == F.lit(dates[-1])).selectExpr("id AS session_id", "1 AS late")
    laps = wh["laps"].join(late, "session_id", "left")
    swapped = F.when(F.col("late").isNull(), F.col("pit_in_time")).when(F.col("pit_in_time").isNull(), F.lit("in"))
    other = {r["model"]: r for r in strategy.evaluate_holdout(dict(wh, laps=laps.withColumn("pit_in_time", swapped))).collect()}
    for name, r in rows.items():
        assert (r["fit_rows"], r["fit_positive"]) == (other[name]["fit_rows"], other[name]["fit_positive"])
        assert r["fit_auc"] == pytest.approx(other[name]["fit_auc"], abs=1e-12)
        assert r["holdout_rows"] == other[name]["holdout_rows"] and r["holdout_positive"] != other[name]["holdout_positive"]


def test_sessions_of_one_date_stay_together(spark, sf001):
    from gridline.sources.warehouse import read_warehouse

    wh = read_warehouse(spark, sf001, pit_jobs.PIT_TABLES)
    total, _ = strategy.check_trainable(strategy.compact_training_set(wh).na.drop(subset=[*strategy.FEATURES, "weight"]))
    fitted, held = (side.agg(F.sum("rows")).first()[0] or 0 for side in strategy.split_by_date(wh))
    assert fitted > 0 and held > 0 and fitted + held == total
    one_day = dict(wh, sessions=wh["sessions"].withColumn("date", F.lit("2020-01-01").cast("timestamp_ntz")))
    assert strategy.split_by_date(one_day)[0].isEmpty()


def test_values_no_tree_tells_apart_share_a_row(spark, sf001):
    from gridline.sources.warehouse import read_warehouse

    wh = read_warehouse(spark, sf001, pit_jobs.PIT_TABLES)
    # Made up for the test: every sample comes with 100 track temperatures, more than a forest has bins.
    more = wh["weather"].drop("track_temp").crossJoin(spark.range(100).selectExpr("20 + id / 10 AS track_temp"))
    wh = dict(wh, weather=more)
    cuts = strategy.find_cuts(wh)
    assert set(cuts) == {"track_temp"}
    every, binned = (strategy.fit_rows(strategy.compact_training_set(wh, cuts=c)).cache() for c in (None, cuts))
    sums = [rows.agg(F.sum("rows"), F.sum("label"), F.sum("fit_weight"), F.count("*")).first() for rows in (every, binned)]
    assert sums[0][0] == sums[1][0] and sums[0][2] == pytest.approx(sums[1][2])
    assert sums[1][3] < sums[0][3] and binned.select("track_temp").distinct().count() <= strategy.MAX_BINS
    # The model puts each temperature and the value that stands for it into the same bin.
    temps = more.select("track_temp").distinct().select("track_temp", strategy._binned("track_temp", cuts).alias("start"))
    bins = strategy.pipeline(cuts=cuts).getStages()[0]
    seen = bins.transform(temps).select("start", F.col("track_temp_bin").alias("bin")).withColumnRenamed("start", "track_temp")
    assert bins.transform(seen).where("bin <> track_temp_bin").isEmpty()


def test_tasks_of_a_fit_stay_small(spark, monkeypatch):
    monkeypatch.setattr(strategy, "ROWS_PER_TASK", 50)
    rows = spark.range(4000).select(*(F.col("id").alias(c) for c in strategy.FEATURES), F.lit(1.0).alias("label"))
    sizes = strategy.dealt(rows).rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
    assert len(sizes) == 80 and sum(sizes) == 4000 and max(sizes) < 150
