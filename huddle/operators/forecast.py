"""Next week's points of every player, from a linear model fitted on earlier seasons."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huddle.config import WEEK, YEAR
from huddle.functions import ship_by_value

ship_by_value(__name__)

FEATURES = ("form", "average_pick", "net_adds")
TERMS = ("1", *FEATURES)


def player_examples(performances: DataFrame, drafted: DataFrame, trends: DataFrame) -> DataFrame:
    """One row per player and week with a known score: the features and ``next_points``.

    ``form`` is the mean of the player's weekly points so far this year. Players nobody
    drafted get the pick after the year's last one.
    """
    weekly = performances.where("player_points is not null").groupBy("player_id", YEAR, WEEK).agg(F.avg("player_points").alias("points"))
    season = Window.partitionBy("player_id", YEAR).orderBy(WEEK)
    following = season.rangeBetween(1, 1)
    picks = drafted.groupBy("player_id", YEAR).agg(F.avg("pick_no").alias("average_pick"))
    last_picks = drafted.groupBy(YEAR).agg(F.max("pick_no").alias("last_pick"))  # one row a year
    return (weekly.withColumns({"form": F.avg("points").over(season), "next_points": F.max("points").over(following)})
            .join(picks, on=["player_id", YEAR], how="left").join(F.broadcast(last_picks), on=YEAR, how="left")
            .join(trends.select("player_id", YEAR, WEEK, "net_adds"), on=["player_id", YEAR, WEEK], how="left")
            .select("player_id", YEAR, WEEK, "form",
                    F.coalesce("average_pick", F.lit(1.0) + F.coalesce("last_pick", F.lit(0))).alias("average_pick"),
                    F.coalesce("net_adds", F.lit(0)).cast("long").alias("net_adds"), "next_points"))


def least_squares(products: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Coefficients from the sums of products of the terms with each other and the target.

    Terms are brought to one scale first, since some are thousands of times larger."""
    scale = np.sqrt(np.diag(products))
    scale[scale == 0] = 1
    return np.linalg.pinv(products / np.outer(scale, scale), rcond=1e-13, hermitian=True) @ (targets / scale) / scale


def yearly_models(examples: DataFrame) -> DataFrame:
    """Columns (_year, weights): for each year the fit over all examples of earlier years.

    Spark sums up the products of all terms per year, so the fit itself sees one small row
    a year whatever the number of examples.
    """
    value = {t: F.lit(1.0) if t == "1" else F.col(t).cast("double") for t in TERMS}
    fits = F.col("next_points").isNotNull()
    sums = [F.coalesce(F.sum(F.when(fits, value[a] * b)), F.lit(0.0)) for a in TERMS for b in (*value.values(), F.col("next_points"))]
    per_year = examples.groupBy(YEAR).agg(*[s.alias(f"s{k}") for k, s in enumerate(sums)])
    earlier = Window.partitionBy(F.lit(0)).orderBy(YEAR).rowsBetween(Window.unboundedPreceding, -1)  # one row a year
    before = per_year.select(YEAR, F.array(*[F.sum(f"s{k}").over(earlier) for k in range(len(sums))]).alias("sums")).where("sums[0] > 0")

    def fit(batches):
        for batch in batches:
            weights = []
            for row in batch.column(1).to_pylist():
                table = np.array(row).reshape(len(TERMS), len(TERMS) + 1)
                weights.append(least_squares(table[:, :-1], table[:, -1]).tolist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(weights, pa.list_(pa.float64()))], [YEAR, "weights"])

    return before.mapInArrow(fit, f"{YEAR} int, weights array<double>")


def player_points_forecast(performances: DataFrame, drafted: DataFrame, trends: DataFrame) -> DataFrame:
    """Each player's predicted points next week, for every year with earlier examples.

    ``performances`` has a row per player, league and week, ``drafted`` one per pick and
    ``trends`` one per player and week. No later week and no result of the same year
    influences a model.
    """
    examples = player_examples(performances, drafted, trends)
    weight = lambda k: F.col("weights")[k]
    predicted = sum((weight(k + 1) * F.col(f) for k, f in enumerate(FEATURES)), weight(0))
    return examples.join(F.broadcast(yearly_models(examples)), on=YEAR).select(
        "player_id", YEAR, WEEK, *FEATURES, "next_points", predicted.alias("predicted_points"))
