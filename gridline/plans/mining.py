"""Rule-mining jobs over lap conditions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridline.operators import rules
from gridline.sources.warehouse import read_warehouse

MINING_TABLES = ("laps", "sessions", "weather", "results", "teams")
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.1
SLICED_TEAM = "Halvard Racing"

_CONTEXT_SQL = """
WITH sw AS (
  SELECT session_id, max(CAST(rainfall AS INTEGER)) AS rainfall, avg(track_temp) AS track_temp
  FROM weather WHERE session_id IS NOT NULL GROUP BY session_id
), ctx AS (
  SELECT l.id AS lap_id, l.personal_best AS is_personal_best, l.compound, l.tyre_life,
         CAST(sw.rainfall AS INTEGER) AS rainfall, sw.track_temp,
         r.position AS classified_position, r.points AS points_scored,
         r.grid_position - r.position AS position_gain, r.team_id
  FROM laps l
  LEFT JOIN sw ON sw.session_id = l.session_id
  LEFT JOIN results r ON r.session_id = l.session_id AND r.driver_id = l.driver_id
  WHERE l.compound IS NOT NULL AND l.compound <> 'UNKNOWN'
    AND EXISTS (SELECT 1 FROM sessions s WHERE s.id = l.session_id)
  {team_filter}
), baskets AS (
  SELECT lap_id, list_sort(list_distinct(list_filter([
    'Compound: ' || compound,
    CASE WHEN tyre_life < 5 THEN 'Tyre_Life: < 5' WHEN tyre_life <= 15 THEN 'Tyre_Life: 5-15'
         WHEN tyre_life > 15 THEN 'Tyre_Life: > 15' END,
    CASE WHEN is_personal_best THEN 'Personal Best: True' WHEN NOT is_personal_best THEN 'Personal Best: False' END,
    CASE WHEN rainfall > 0 THEN 'Rainfall: Yes' WHEN rainfall IS NOT NULL THEN 'Rainfall: No' END,
    CASE WHEN track_temp < 25 THEN 'Track_Temp: < 25C' WHEN track_temp <= 40 THEN 'Track_Temp: 25-40C'
         WHEN track_temp > 40 THEN 'Track_Temp: > 40C' END,
    CASE WHEN classified_position <= 3 THEN 'Podium Finish: True'
         WHEN classified_position IS NOT NULL THEN 'Podium Finish: False' END,
    CASE WHEN points_scored > 0 THEN 'Points Scored: True' WHEN points_scored IS NOT NULL THEN 'Points Scored: False' END,
    CASE WHEN position_gain > 0 THEN 'Position Gained: True'
         WHEN position_gain IS NOT NULL THEN 'Position Gained: False' END
  ], lambda x: x IS NOT NULL))) AS items
  FROM ctx
), nb AS (SELECT count(*) AS n FROM baskets),
masks AS (SELECT items, unnest(range(1, CAST(1 AS BIGINT) << len(items))) AS m FROM baskets WHERE len(items) > 0),
subsets AS (SELECT list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS items FROM masks),
freq AS (
  SELECT items, CAST(count(*) AS BIGINT) AS freq, count(*) / (SELECT n FROM nb) AS support
  FROM subsets GROUP BY items HAVING count(*) / (SELECT n FROM nb) >= {min_support}
), splits AS (
  SELECT items, freq, unnest(range(1, (CAST(1 AS BIGINT) << len(items)) - 1)) AS m FROM freq WHERE len(items) >= 2
), rules AS (
  SELECT array_to_string(list_filter(s.items, lambda x, i: ((m >> (i - 1)) & 1) = 1), ', ') AS antecedents,
         array_to_string(list_filter(s.items, lambda x, i: ((m >> (i - 1)) & 1) = 0), ', ') AS consequents,
         s.freq / (SELECT n FROM nb) AS support,
         s.freq / fa.freq AS confidence,
         (s.freq / fa.freq) / (fc.freq / (SELECT n FROM nb)) AS lift
  FROM splits s
  JOIN freq fa ON fa.items = list_filter(s.items, lambda x, i: ((m >> (i - 1)) & 1) = 1)
  JOIN freq fc ON fc.items = list_filter(s.items, lambda x, i: ((m >> (i - 1)) & 1) = 0)
)
"""


def _context_sql(team: str | None = None) -> str:
    team_filter = (
        f"AND r.team_id IN (SELECT id FROM teams WHERE name = '{team}')" if team is not None else ""
    )
    return _CONTEXT_SQL.format(team_filter=team_filter, min_support=MIN_SUPPORT)


LAP_CONTEXT_SQL = _context_sql() + """
SELECT lap_id, is_personal_best, compound, tyre_life, rainfall, track_temp, classified_position,
       points_scored, position_gain FROM ctx
"""

LAP_BASKETS_SQL = _context_sql() + "SELECT lap_id, items FROM baskets"

FREQUENT_LAP_ITEMSETS_SQL = _context_sql() + "SELECT items, freq, support FROM freq"

LAP_ASSOCIATION_RULES_SQL = _context_sql() + f"""
SELECT antecedents, consequents, support, confidence, lift FROM rules WHERE confidence >= {MIN_CONFIDENCE}
"""


def _targeted_sql(target: str, team: str | None = None) -> str:
    return _context_sql(team) + f"""
SELECT antecedents, consequents, round_even(support, 3) AS support, round_even(confidence, 3) AS confidence,
       round_even(lift, 3) AS lift
FROM rules WHERE confidence >= {MIN_CONFIDENCE} AND contains(consequents, '{target}')
ORDER BY lift DESC
"""


MINE_LAP_RULES_SQL = _targeted_sql(rules.TARGETS["personal_best"])
PODIUM_RULES_SQL = _targeted_sql(rules.TARGETS["podium"])
TEAM_SLICED_RULES_SQL = _targeted_sql(rules.TARGETS["personal_best"], SLICED_TEAM)


def _wh(spark: SparkSession, root: str):
    return read_warehouse(spark, root, MINING_TABLES)


def lap_context(spark: SparkSession, root: str) -> DataFrame:
    """Each known-compound lap with its session weather summary and its driver's result."""
    return rules.lap_context(_wh(spark, root))


def lap_baskets(spark: SparkSession, root: str) -> DataFrame:
    """One basket of condition items per lap."""
    return rules.baskets(rules.lap_context(_wh(spark, root)))


def frequent_lap_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """Every lap-condition itemset in at least one percent of baskets."""
    itemsets, _ = rules.frequent_itemsets(rules.baskets(rules.lap_context(_wh(spark, root))), MIN_SUPPORT)
    return itemsets


def lap_association_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every rule between lap conditions at the default thresholds, multi-item consequents included."""
    itemsets, n = rules.frequent_itemsets(rules.baskets(rules.lap_context(_wh(spark, root))), MIN_SUPPORT)
    if n == 0:
        return spark.createDataFrame(
            [], "antecedents string, consequents string, support double, confidence double, lift double"
        )
    return rules.association_rules(itemsets, n, MIN_CONFIDENCE)


def mine_lap_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rules whose consequent mentions a personal best, ranked by lift."""
    return rules.mine_rules(_wh(spark, root), MIN_SUPPORT, MIN_CONFIDENCE, rules.TARGETS["personal_best"])


def podium_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rules whose consequent mentions a podium finish."""
    return rules.mine_rules(_wh(spark, root), MIN_SUPPORT, MIN_CONFIDENCE, rules.TARGETS["podium"])


def team_sliced_rules(spark: SparkSession, root: str) -> DataFrame:
    """Personal-best rules mined only over one team's laps."""
    return rules.mine_rules(
        _wh(spark, root), MIN_SUPPORT, MIN_CONFIDENCE, rules.TARGETS["personal_best"], team_names=[SLICED_TEAM]
    )


def lap_rules_by_slice(spark: SparkSession, root: str) -> DataFrame:
    """Personal-best rules for every driver, team, session type, event, circuit and year."""
    wh = read_warehouse(spark, root, (*MINING_TABLES, "drivers", "circuits"))
    return rules.rules_by_slice(wh, MIN_SUPPORT, MIN_CONFIDENCE)
