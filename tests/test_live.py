"""Minutes of a live race do not depend on how its samples are dealt over batches."""

from __future__ import annotations

from datetime import datetime, timedelta

from gridline.schema import FEED_SCHEMAS
from gridline.streaming import live
from gridline.streaming.feeds import read_feed_stream

START = datetime(2026, 1, 1, 12)


def _row(seq, sent, delay, driver="AAA", speed=200.0, gap=5.0):
    # Made-up sample, relayed ``delay`` seconds after it was sent.
    at = START + timedelta(seconds=sent)
    return (2026, 1, 1, seq, at, at + timedelta(seconds=delay), driver, 1, speed, "", gap)


def test_minutes_settle_over_batches_and_restarts(spark, scratch):
    nan = float("nan")
    batches = [
        [_row(1, 0, 1), _row(2, 59, 1, speed=nan, gap=nan), _row(3, 61, 1, None, 90.0, nan)],
        [_row(1, 0, 500), _row(4, 30, 600, speed=300.0), _row(5, 620, 1, speed=100.0)],
        [_row(6, 31, 601, speed=999.0), _row(7, 2000, 1), _row(5, 620, 900, speed=100.0)],
        [_row(8, 2001, 1, speed=210.0, gap=1.0)],
    ]
    for n, rows in enumerate(batches):
        spark.createDataFrame(rows, FEED_SCHEMAS["live_feed"]).coalesce(1).write.parquet(f"{scratch}/feed/part{n}")
        # Each pass is a restart: it reads only what is new.
        stream = read_feed_stream(spark, f"{scratch}/feed/*", "live_feed")
        for query in live.follow(stream, f"{scratch}/out"):
            query.awaitTermination()
    found = {(r.driver, r.minute): (r.samples, r.top_speed, r.closest_gap) for r in live.minutes_so_far(spark, f"{scratch}/out").collect()}
    assert found == {
        ("AAA", START): (3, 300.0, 5.0),
        (None, START + timedelta(minutes=1)): (1, 90.0, None),
        ("AAA", START + timedelta(minutes=10)): (1, 100.0, 5.0),
        ("AAA", START + timedelta(minutes=33)): (2, 210.0, 1.0),
    }
    assert sorted(r.seq for r in live.late_rows(spark, f"{scratch}/out").collect()) == [5, 6]
