"""Innings analytics: totals, over status, score lines, fall of wickets, extras.

Each innings is the group ``(id, team)``; the last delivery of an innings is
found with ``max(struct(over_no, ball))`` inside the same aggregate as the
totals, so no self-join or second pass is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


_BALL_BITS = 32


def position_key(over_no: Column, ball: Column) -> Column:
    """A delivery's (over, ball) position as one long that sorts the same way.

    ``ball`` is an array index (0 <= ball < 2^31), so ``over * 2^32 + ball``
    orders positions exactly. A plain long lets the aggregates that look for
    an innings' first or last ball run as hash aggregates instead of sorting
    structs. A missing over sorts first, as NULL does in ascending order.
    """
    key = F.shiftleft(over_no.cast("long"), _BALL_BITS) + ball.cast("long")
    return F.when(over_no.isNull(), F.lit(-(2 ** 63)) + ball.cast("long")).otherwise(key)


def position_of(key: Column) -> Column:
    """``struct<over_no, ball>`` back from a :func:`position_key` (NULL over for the missing-over range)."""
    over_no = F.shiftright(key, _BALL_BITS).cast("int")
    ball = key.bitwiseAND(F.lit((1 << _BALL_BITS) - 1)).cast("int")
    missing = key < F.lit(-(2 ** 63) + (1 << _BALL_BITS))
    return F.struct(F.when(~missing, over_no).alias("over_no"), ball.alias("ball"))


def over_status(last: Column) -> Column:
    """``'20'`` when the last ball is at over 19 and ball + 1 > 5, else ``over.(ball+1)``.

    Only the twentieth over rolls up; a finished 13th over prints ``12.6``.
    """
    over_no, ball = last["over_no"], last["ball"]
    return F.when((over_no == 19) & (ball + 1 > 5), F.lit("20")).otherwise(
        F.concat(over_no.cast("string"), F.lit("."), (ball + 1).cast("string"))
    )


def _innings_aggregate(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy("id", "team").agg(
        F.sum("total").alias("runs"),
        F.count("wickets").alias("wickets"),
        F.max("over_no").alias("last_over"),
        F.max(position_key(F.col("over_no"), F.col("ball"))).alias("_last_key"),
    ).withColumn("_last", position_of(F.col("_last_key")))


def overs_status(deliveries: DataFrame) -> DataFrame:
    """How far each innings got, from its last delivery in (over, ball) order."""
    return _innings_aggregate(deliveries).select("team", "id", over_status(F.col("_last")).alias("over_status"))


def innings_score(deliveries: DataFrame) -> DataFrame:
    """``{runs}-{wickets}`` of each innings with its over status."""
    agg = _innings_aggregate(deliveries)
    return agg.select(
        "team", "id",
        F.concat(F.col("runs").cast("string"), F.lit("-"), F.col("wickets").cast("string")).alias("sc_wicket"),
        over_status(F.col("_last")).alias("over_status"),
    )


def innings_totals(deliveries: DataFrame) -> DataFrame:
    """Runs, wickets (deliveries with a wicket) and last over of each innings."""
    return _innings_aggregate(deliveries).select("team", "id", "runs", "wickets", "last_over")


def innings_overs_started(deliveries: DataFrame) -> DataFrame:
    """Runs, wickets and overs started (last over + 1, finished or not) of each innings."""
    return _innings_aggregate(deliveries).select(
        "team", "id", "runs", "wickets", (F.col("last_over").cast("long") + 1).alias("overs")
    )


def score_line(scores: DataFrame) -> DataFrame:
    """``{sc_wicket}({over_status})`` of each innings."""
    return scores.select(
        "id", "team", F.concat(F.col("sc_wicket"), F.lit("("), F.col("over_status"), F.lit(")")).alias("score")
    )


def fall_of_wickets(deliveries: DataFrame) -> DataFrame:
    """``{running}-{n} ({player},{over}.{ball})`` for each wicket, joined by ','.

    The running total is taken over all rows of the innings before keeping the
    wicket rows, so it includes the wicket ball itself.
    """
    innings_order = Window.partitionBy("id", "team").orderBy("over_no", "ball")
    running = deliveries.select(
        "id", "team", "over_no", "ball", "wickets_player_out",
        F.sum("total").over(innings_order).alias("running"),
    )
    wickets = running.filter(F.col("wickets_player_out").isNotNull())
    numbered = wickets.withColumn("n", F.dense_rank().over(innings_order))
    entries = numbered.select(
        "id", "team", "n",
        F.concat(
            F.col("running").cast("string"), F.lit("-"), F.col("n").cast("string"), F.lit(" ("),
            F.col("wickets_player_out"), F.lit(","), F.col("over_no").cast("string"), F.lit("."),
            F.col("ball").cast("string"), F.lit(")"),
        ).alias("entry"),
    )
    listed = entries.groupBy("id", "team").agg(F.sort_array(F.collect_list(F.struct("n", "entry"))).alias("_l"))
    return listed.select("id", "team", F.array_join(F.transform("_l", lambda x: x["entry"]), ",").alias("result"))


def extras_line(lb: Column, nb: Column, wd: Column) -> Column:
    """``{lb+nb+wd} ( {lb} LB,{nb} NB,{wd} WD)`` from sums (NULL sums count as 0)."""
    lb, nb, wd = (F.coalesce(c, F.lit(0)) for c in (lb, nb, wd))
    return F.concat(
        (lb + nb + wd).cast("string"), F.lit(" ( "), lb.cast("string"), F.lit(" LB,"),
        nb.cast("string"), F.lit(" NB,"), wd.cast("string"), F.lit(" WD)"),
    )


def extras_summary(deliveries: DataFrame) -> DataFrame:
    """``{lb+nb+wd} ( {lb} LB,{nb} NB,{wd} WD)``; byes and penalties are not part of it."""
    agg = deliveries.groupBy("id", "team").agg(
        F.sum("legbyes").alias("lb"), F.sum("noballs").alias("nb"), F.sum("wides").alias("wd"),
    )
    return agg.select("id", "team", extras_line(F.col("lb"), F.col("nb"), F.col("wd")).alias("extras"))


def innings_lines(deliveries: DataFrame) -> DataFrame:
    """Score line, extras line and document innings number of each innings, from one aggregate."""
    agg = deliveries.groupBy("id", "team").agg(
        F.sum("total").alias("runs"),
        F.count("wickets").alias("wickets"),
        F.max(position_key(F.col("over_no"), F.col("ball"))).alias("_last_key"),
        F.sum("legbyes").alias("lb"), F.sum("noballs").alias("nb"), F.sum("wides").alias("wd"),
        F.min("innings_no").alias("innings_no"),
    )
    sc_wicket = F.concat(F.col("runs").cast("string"), F.lit("-"), F.col("wickets").cast("string"))
    status = over_status(position_of(F.col("_last_key")))
    return agg.select(
        "id", "team", "innings_no",
        F.concat(sc_wicket, F.lit("("), status, F.lit(")")).alias("score"),
        extras_line(F.col("lb"), F.col("nb"), F.col("wd")).alias("extras"),
    )


def deliveries_per_over(deliveries: DataFrame) -> DataFrame:
    """Rows per over of each innings, illegal deliveries included."""
    return deliveries.groupBy("id", "team", "over_no").agg(F.count(F.lit(1)).alias("n"))


def wicket_kinds(deliveries: DataFrame) -> DataFrame:
    """Distinct dismissal kinds, NULL (no wicket) included."""
    return deliveries.select("wickets_kind").distinct()


def over_progression(deliveries: DataFrame) -> DataFrame:
    """Runs and wickets per over, with the running score at the end of each over."""
    per_over = deliveries.groupBy("id", "team", "over_no").agg(
        F.coalesce(F.sum("total"), F.lit(0)).alias("runs"),
        F.count("wickets").alias("wickets"),
    )
    w = Window.partitionBy("id", "team").orderBy("over_no")
    return per_over.select(
        "id", "team", "over_no", "runs", "wickets",
        F.sum("runs").over(w).alias("cum_runs"),
        F.sum("wickets").over(w).alias("cum_wickets"),
    )


def powerplay_scores(deliveries: DataFrame) -> DataFrame:
    """Runs, wickets and legal balls in overs 0 to 5 of each innings."""
    pp = F.col("over_no").between(0, 5)
    return deliveries.groupBy("id", "team").agg(
        F.coalesce(F.sum(F.when(pp, F.col("total"))), F.lit(0)).cast("long").alias("pp_runs"),
        F.count_if(pp & F.col("wickets").isNotNull()).alias("pp_wickets"),
        F.count_if(pp & F.col("wides").isNull() & F.col("noballs").isNull()).alias("pp_balls"),
    )


def partnerships(deliveries: DataFrame) -> DataFrame:
    """Runs and balls of each stand between successive wickets.

    A row's stand is 1 + the number of wicket rows strictly before it in
    (over, ball) order, so stand k ends with wicket k and rows after the last
    wicket form an unbroken final stand. One running count over each innings
    and one aggregate; no self-join. Positions must be unique within an
    innings (ids shared by several documents are left out by the caller).
    """
    is_wicket = F.col("wickets_player_out").isNotNull()
    earlier = (
        Window.partitionBy("id", "team").orderBy("over_no", "ball")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    tagged = deliveries.select(
        "id", "team", "total", "wides", is_wicket.alias("_is_w"),
        (F.coalesce(F.sum(is_wicket.cast("int")).over(earlier), F.lit(0)) + 1).alias("stand"),
    )
    per_stand = tagged.groupBy("id", "team", "stand").agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast("long").alias("runs"),
        F.count_if(F.col("wides").isNull()).alias("balls"),
        F.max(F.col("_is_w").cast("int")).alias("_closed"),
    )
    return per_stand.select(
        "id", "team", F.col("stand").cast("int").alias("stand"), "runs", "balls", (F.col("_closed") == 0).alias("unbroken")
    )
