"""Rules and styles per slice equal the same jobs run on that slice's rows alone; clusters are local optima."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridline.operators import cube, rules, styles
from gridline.plans import mining, styles as style_jobs
from gridline.sources.warehouse import read_warehouse


@pytest.fixture(scope="module")
def wh(spark, sf001):
    return read_warehouse(spark, sf001)


def _of(rows, dimension, member):
    return sorted(tuple(r)[2:] for r in rows if (r["dimension"], r["member"]) == (dimension, member))


def test_rules_of_a_slice_equal_rules_over_its_laps(spark, sf001, wh):
    found = mining.lap_rules_by_slice(spark, sf001).collect()
    assert {r["dimension"] for r in found} == {"Driver", "Team", "Session", "Event", "Circuit", "Year"}
    team = next(r["member"] for r in found if r["dimension"] == "Team")
    event = next(r["member"] for r in found if r["dimension"] == "Event")
    slices = {
        ("Team", team): rules.lap_context(wh, [team]),
        ("Event", event): rules.lap_context({**wh, "sessions": wh["sessions"].where(F.col("event_name") == event)}),
    }
    for (dimension, member), context in slices.items():
        itemsets, n = rules.frequent_itemsets(rules.baskets(context), 0.01)
        alone = rules.association_rules(itemsets, n, 0.1).where(F.col("consequents").contains("Personal Best: True"))
        expected = sorted(map(tuple, alone.collect()))
        got = _of(found, dimension, member)
        assert [r[:2] for r in got] == [r[:2] for r in expected]
        assert np.allclose([r[2:] for r in got], [r[2:] for r in expected], rtol=1e-12)


def test_styles_of_a_slice_are_clusters_of_its_own_profiles(spark, sf001, wh):
    found = style_jobs.straight_styles_by_slice(spark, sf001).collect()
    features = styles.profile_features("Straights")
    assert {r["dimension"] for r in found} >= {"Session", "Event", "Circuit", "Year"}
    for dimension, member in {(r["dimension"], r["member"]) for r in found}:
        own = [r for r in found if (r["dimension"], r["member"]) == (dimension, member)]
        points, labels = np.array([[r[f] for f in features] for r in own]), np.array([r["cluster"] for r in own])
        centres = np.array([points[labels == c].mean(axis=0) for c in range(3)])
        assert (np.diff(centres[:, 1]) >= 0).all()
        gaps = ((points[:, None] - centres) ** 2).sum(axis=2)
        assert np.allclose(gaps[np.arange(len(own)), labels], gaps.min(axis=1))
    year = next(r["member"] for r in found if r["dimension"] == "Year")
    sessions = wh["sessions"].where(F.year("date") == int(year))
    alone = styles.style_profile({**wh, "sessions": sessions}, "Straights").na.drop().collect()
    got = _of(found, "Year", year)
    assert [r[0] for r in got] == sorted(r["driver_name"] for r in alone)
    assert np.allclose([r[1:4] for r in got], [r[1:4] for r in sorted(map(tuple, alone))])


def test_season_profiles_share_their_clusters(spark, sf001):
    rows = style_jobs.cluster_corner_styles_by_season(spark, sf001).collect()
    assert len({(r["driver_name"], r["season"]) for r in rows}) == len(rows)
    assert {r["cluster"] for r in rows} == {0, 1, 2}


def test_clusters_of_equal_points():
    labels, centres = styles.k_means(np.ones((5, 2)), 3)
    assert len(set(labels)) == 1 and np.allclose(centres, 1)


def test_sliced_telemetry_is_filtered_before_it_is_aggregated(spark, wh):
    plan = cube.query(cube.TELEMETRY, wh, "Driver", "speed", "AVG", slice=("Year", [2021]))._jdf.queryExecution().optimizedPlan()
    assert "LeftSemi" in plan.toString()
