"""Pit-stop strategy jobs: the training table, the saved model and scoring."""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from gridline.operators import strategy
from gridline.session import stable_dir
from gridline.sources.warehouse import read_warehouse

PIT_TABLES = ("laps", "weather", "results", "sessions")


def model_path(spark: SparkSession, root: str) -> str:
    """Where the pit model trained on the warehouse at ``root`` is saved (under the shared folder)."""
    return stable_dir(spark, "models", "pit-" + hashlib.sha1(root.encode()).hexdigest()[:16])


PIT_TRAINING_SET_SQL = """
WITH laps_r AS (
  SELECT l.id AS lap_id, l.session_id, l.lap_number, l.tyre_life,
         CAST(coalesce(l.compound = 'SOFT', false) AS INTEGER) AS is_soft,
         CAST(coalesce(l.compound = 'MEDIUM', false) AS INTEGER) AS is_medium,
         CAST(coalesce(l.compound = 'HARD', false) AS INTEGER) AS is_hard,
         r.position - l.position AS position_delta,
         r.grid_position - TRY_CAST(TRY_CAST(r.classified_position AS DOUBLE) AS INTEGER) AS total_race_gain,
         CAST(l.pit_in_time IS NOT NULL AS INTEGER) AS pitted
  FROM laps l JOIN results r ON r.session_id = l.session_id AND r.driver_id = l.driver_id
  WHERE r.status = 'Finished' AND l.tyre_life IS NOT NULL AND r.position IS NOT NULL AND l.position IS NOT NULL
), rows AS (
  SELECT lr.*, w.id AS weather_id, w.track_temp, CAST(w.rainfall AS INTEGER) AS rainfall,
         CASE WHEN total_race_gain IS NULL THEN NULL ELSE greatest(-10, least(10, total_race_gain)) END AS g
  FROM laps_r lr JOIN weather w ON w.session_id = lr.session_id WHERE w.track_temp IS NOT NULL
)
SELECT lap_id, weather_id, lap_number, tyre_life, track_temp, rainfall, is_soft, is_medium, is_hard, position_delta,
       total_race_gain, pitted,
       0.1 + 1.9 * (g - (SELECT min(g) FROM rows)) / ((SELECT max(g) FROM rows) - (SELECT min(g) FROM rows) + 0.000001)
         AS weight
FROM rows
"""


def pit_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Finishers' laps crossed with their session's weather samples: features, label and weight."""
    return strategy.training_set(read_warehouse(spark, root, PIT_TABLES))


def fit_pit_model(spark: SparkSession, root: str, refit: bool = False, path: str | None = None) -> DataFrame:
    """Fit and save the weighted pit model, or reuse the saved one; one summary row."""
    wh = read_warehouse(spark, root, PIT_TABLES)
    model, _ = strategy.load_or_fit(spark, path or model_path(spark, root), lambda: wh, refit=refit)
    return strategy.summary(model, strategy.compact_training_set(wh, cuts=strategy.cuts_of(model)))


def pit_model_holdout(spark: SparkSession, root: str) -> DataFrame:
    """How well is a pit stop predicted in sessions the model has not seen, with and without the final position?"""
    return strategy.evaluate_holdout(read_warehouse(spark, root, PIT_TABLES))


def saved_model(spark: SparkSession, root: str, path: str | None = None) -> PipelineModel:
    """The saved pit model for ``root``; fitted and saved once if none exists yet."""
    model, _ = strategy.load_or_fit(
        spark, path or model_path(spark, root),
        lambda: read_warehouse(spark, root, PIT_TABLES),
    )
    return model


def score_pit_states(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Pit probability and advice for every race state built from the laps, with the saved model."""
    model = saved_model(spark, root, path)
    return strategy.score(model, strategy.race_states(read_warehouse(spark, root, PIT_TABLES)))
