"""Bursts of comments; the comments are made up."""

from __future__ import annotations

from threadlens.plans.trends import commenter_sessions
from threadlens.schemas import COMMENTS


def test_an_hour_of_silence_opens_a_burst(spark):
    times = {1: 0, 2: 3599, 3: 7199, 4: 7199, 5: 20000}
    rows = [{"id": number, "time": time, "author": "ann", "text": "x"} for number, time in times.items()]
    rows += [rows[0], {"id": 9, "time": 5, "author": "Ann", "text": "x"}, {"id": 10, "time": None, "author": "ann", "text": "x"}]
    df = spark.createDataFrame([tuple(row.get(name) for name in COMMENTS.names) for row in rows], COMMENTS)
    found = sorted(tuple(row) for row in commenter_sessions(df).collect())
    assert found == [("Ann", 5, 5, 1), ("ann", 0, 3599, 2), ("ann", 7199, 7199, 2), ("ann", 20000, 20000, 1)]
