"""The points forecast against a least-squares fit over the gathered examples."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from huddle import jobs
from huddle.operators import forecast


def test_predictions_equal_a_fit_on_earlier_years(spark, data_dir):
    d = f"{data_dir}/odd"
    drafted, trends = jobs.draft_results(spark, d), jobs.player_trend_summary(spark, d)
    examples = forecast.player_examples(jobs.player_performances(spark, d), drafted, trends).toPandas()
    found = jobs.player_points_forecast(spark, d).toPandas()
    first = examples["_year"].min()
    assert set(found["_year"]) == set(examples["_year"]) - {first}
    for year, rows in found.groupby("_year"):
        past = examples[(examples["_year"] < year) & examples["next_points"].notna()]
        terms = lambda x: np.column_stack([np.ones(len(x)), x[list(forecast.FEATURES)].astype(float)])
        weights = np.linalg.lstsq(terms(past), past["next_points"].to_numpy(float), rcond=None)[0]
        assert np.allclose(rows["predicted_points"], terms(rows) @ weights, rtol=1e-7, atol=1e-7)
        assert len(rows) == (examples["_year"] == year).sum()


def test_examples_use_the_week_after_and_undrafted_players(spark):
    performances = spark.createDataFrame(
        [("a", 2024, 1, 10.0), ("a", 2024, 1, 20.0), ("a", 2024, 2, 6.0), ("a", 2024, 4, 1.0), ("b", 2024, 1, None), ("c", 2024, 1, 3.0)],
        "player_id string, _year int, _matchup_week int, player_points double")
    drafted = spark.createDataFrame([("a", 2024, 4), ("a", 2024, 8), ("x", 2024, 30)], "player_id string, _year int, pick_no int")
    trends = spark.createDataFrame([("a", 2024, 2, -5)], "player_id string, _year int, _matchup_week int, net_adds long")
    found = forecast.player_examples(performances, drafted, trends)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:3]) == [
        ("a", 2024, 1, 15.0, 6.0, 0, 6.0), ("a", 2024, 2, 10.5, 6.0, -5, None), ("a", 2024, 4, 22 / 3, 6.0, 0, None),
        ("c", 2024, 1, 3.0, 31.0, 0, None)]
    assert forecast.player_points_forecast(performances, drafted, trends).count() == 0  # no earlier year
    assert found.where(F.lit(False)).count() == 0


def test_terms_that_never_vary_do_no_harm():
    terms = np.array([[1.0, 2.0, 5.0, 0.0], [1.0, 4.0, 5.0, 0.0], [1.0, 7.0, 5.0, 0.0]])
    target = np.array([3.0, 5.0, 8.0])
    weights = forecast.least_squares(terms.T @ terms, terms.T @ target)
    assert np.allclose(terms @ weights, target)
