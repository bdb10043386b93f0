"""Chases: second innings that were won or lost, and how likely a win was before every ball.

The win probability is a logistic model of the position: runs needed, balls left and wickets lost. Positions repeat
across matches, so the whole archive reduces to one row per position before the model is fitted. Matches are dealt
to folds, and each fold is scored by a model that was fitted on the others, so a match never helps to score itself.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creasebook.functions.ids import iso_year

#: The parts of a document that name the first innings and their target.
TARGETS = "innings array<struct<team:string,target:struct<runs:bigint,overs:double>>>"

FOLDS = 5
#: Positions beyond these are scored like the last one, which bounds how many there are.
MOST_RUNS, MOST_BALLS = 600, 600


def chases(targets: DataFrame, deliveries: DataFrame, staged: DataFrame, shared: DataFrame) -> DataFrame:
    """Matches whose second innings was a chase that ended: id, venue, year, target, overs, outcome.

    ``outcome`` is ``'chased'``, ``'defended'`` or ``'tied'``. Without a target in the document, it is one run more
    than the first innings made.
    """
    first, second = F.get("innings", 0), F.get("innings", 1)
    sides = targets.select("id", first["team"].alias("first"), second["team"].alias("second"), second["target"].alias("target"))
    sides = sides.where("first != second").join(shared, "id", "left_anti")
    totals = deliveries.where("innings_no = 0").groupBy("id").agg(F.sum("total").alias("made"))
    info = staged.select("id", "venue", iso_year(F.col("meta_date")).alias("year"), F.col("overs").alias("match_overs"), "outcome")
    winner, result = F.col("outcome.winner"), F.col("outcome.result")
    outcome = (
        F.when(winner == F.col("second"), "chased").when(winner == F.col("first"), "defended").when(winner.isNull() & (result == "tie"), "tied")
    )
    return sides.join(totals, "id", "left").join(info, "id").select(
        "id", "venue", "year",
        F.coalesce("target.runs", F.coalesce("made", F.lit(0)) + 1).alias("target"),
        F.coalesce("target.overs", "match_overs", F.lit(20)).alias("overs"),
        outcome.alias("outcome"),
    ).where("outcome is not null")


def chase_outcomes(chased: DataFrame) -> DataFrame:
    """How often targets were chased at each venue and year, and which."""
    won, lost = F.col("outcome") == "chased", F.col("outcome") == "defended"
    counts = chased.groupBy("venue", "year").agg(
        F.count(F.lit(1)).alias("chases"),
        F.count_if(won).alias("chased"),
        F.count_if(lost).alias("defended"),
        F.count_if(F.col("outcome") == "tied").alias("tied"),
        F.avg("target").alias("avg_target"),
        F.max(F.when(won, F.col("target"))).alias("highest_chased"),
        F.min(F.when(lost, F.col("target"))).alias("lowest_defended"),
    )
    return counts.select(
        "venue", "year", "chases", "chased", "defended", "tied", (F.col("chased") / F.col("chases")).alias("chased_share"),
        "avg_target", "highest_chased", "lowest_defended",
    )


def positions(chased: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The position before every ball of every chase that was won or lost."""
    before = Window.partitionBy("id").orderBy("over_no", "ball").rowsBetween(Window.unboundedPreceding, -1)
    legal = F.col("wides").isNull() & F.col("noballs").isNull()

    def so_far(c: Column) -> Column:
        return F.coalesce(F.sum(c).over(before), F.lit(0))

    balls = deliveries.where("innings_no = 1").select(
        "id", "over_no", "ball", so_far(F.coalesce("total", F.lit(0))).alias("made"),
        so_far(legal.cast("int")).alias("bowled"), so_far(F.col("wickets").isNotNull().cast("int")).alias("wickets_lost"),
    )
    ended = chased.where("outcome != 'tied'")
    return balls.join(ended, "id").select(
        "id", "over_no", "ball",
        (F.col("target") - F.col("made")).alias("runs_needed"),
        (F.floor(F.col("overs") * 6) - F.col("bowled")).alias("balls_left"),
        "wickets_lost", (F.col("outcome") == "chased").alias("won"),
    )


def _features(runs, balls, wickets, root) -> list:
    """What the model weighs: the runs needed and the balls left, in units of their usual spread, and the wickets lost."""
    spread = root(balls + 1)
    return [runs / spread, spread, wickets / 10, wickets / 10 * spread, runs * wickets / (10 * spread)]


def _fit(x: np.ndarray, won: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a slight pull to zero, by Newton's method; `won` of `n` at each row of `x`."""
    weights = np.zeros(x.shape[1])
    pull = np.full(x.shape[1], 1e-3 * max(1, n.sum()) / 100)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (won - n * p) - pull * weights
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + np.diag(pull), slope)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return weights


def win_probability(before_balls: DataFrame) -> DataFrame:
    """The positions with `win_probability`, learned from the matches of the other folds."""
    runs = F.least(F.greatest("runs_needed", F.lit(0)), F.lit(MOST_RUNS))
    balls = F.least(F.greatest("balls_left", F.lit(0)), F.lit(MOST_BALLS))
    fold = F.pmod(F.xxhash64("id"), F.lit(FOLDS))
    cells = before_balls.groupBy(fold.alias("fold"), runs.alias("runs"), balls.alias("balls"), F.least("wickets_lost", F.lit(10)).alias("wickets"))
    cells = cells.agg(F.count(F.lit(1)).alias("n"), F.count_if("won").alias("won")).toPandas().astype(float)
    x = np.stack([np.ones(len(cells)), *_features(cells["runs"], cells["balls"], cells["wickets"], np.sqrt)], axis=1)

    terms = [F.lit(1.0), *_features(runs, balls, F.least("wickets_lost", F.lit(10)), F.sqrt)]
    odds = F.lit(0.0)
    for k in range(FOLDS):
        others = (cells["fold"] != k).to_numpy()
        weights = _fit(x[others], cells["won"].to_numpy()[others], cells["n"].to_numpy()[others])
        score = sum((term * float(w) for term, w in zip(terms, weights, strict=True)), F.lit(0.0))
        odds = F.when(fold == k, score).otherwise(odds)
    return before_balls.withColumn("win_probability", 1 / (1 + F.exp(-odds)))
