"""Conforming layouts before a union, bag union of weeks, and repeatable previews."""

from __future__ import annotations

from pyspark.sql.types import StructType

from huddle.operators.sets import append_weeks, conform_schema
from huddle.plans.reports import preview


def test_conform_and_append(spark):
    new = spark.createDataFrame([("L", 1, 2.5, "x")], "l string, w int, s double, extra string")
    old = spark.createDataFrame([("L", "1")], "l string, w string")
    target = StructType.fromDDL("l string, w int, s double")
    conformed = conform_schema(old, target)
    assert conformed.schema == target
    assert conformed.collect()[0]["s"] is None
    both = append_weeks(new.drop("extra"), old, old)
    assert both.count() == 3
    assert [r["w"] for r in both.collect()] == [1, 1, 1]


def test_preview_is_repeatable(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(100)], "a int, b int").repartition(5)
    first = [tuple(r) for r in preview(df, 5).collect()]
    again = [tuple(r) for r in preview(df.repartition(3), 5).collect()]
    assert first == again == [(0, 0), (0, 7), (0, 14), (0, 21), (0, 28)]


def test_score_history_unnests_to_its_input(spark):
    from huddle.plans.reports import score_history, unnest_history

    rows = [("L", 2024, 1, 1, 0.5), ("L", 2024, 1, 3, None), ("L", 2024, 1, 2, 0.25), ("M", 2024, 2, 1, 1.0)]
    weekly = spark.createDataFrame(rows, "_league_id string, _year int, roster_id int, _matchup_week int, "
                                         "week_power_points double")
    history = score_history(weekly)
    first = {(r["_league_id"], r["roster_id"]): (r["weeks"], r["scores"]) for r in history.collect()}
    assert first[("L", 1)] == ([1, 2, 3], [0.5, 0.25, None])
    back = unnest_history(history).select(*weekly.columns)
    assert back.exceptAll(weekly).count() == 0 and weekly.exceptAll(back).count() == 0
