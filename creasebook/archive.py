"""An archive of match files, as lazily built Spark relations.

:class:`Archive` reads the stage table ``match_files`` (and, where needed,
``scorecard_requests`` and ``people``) from a folder and exposes every derived
relation as a lazy DataFrame. Nothing is computed until an action runs.

Two parses of the bodies are used, each reading only what it needs: one with
the info section typed (match dimensions) and one with the innings typed (the
delivery fact table). Queries that branch many times over the delivery table
use :attr:`Archive.shared_deliveries`, which hash-partitions the fact table by
innings once; every branch reuses that exchange, so the bodies are parsed once
and aggregates, windows and joins keyed by innings need no further shuffle.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creasebook import schema
from creasebook.operators import batting as bat
from creasebook.operators import bowling as bowl
from creasebook.operators import innings as inn
from creasebook.operators import matches as mat
from creasebook.operators import normalize as norm
from creasebook.sources import stage as stg

INFO_DOCUMENT = f"meta {schema.META}, info {schema.INFO}"
INNINGS_DOCUMENT = f"meta {schema.META}, innings {schema.INNINGS}"


class Archive:
    """Relations of one stage folder, optionally as of a landing time.

    With ``materialized`` set, the two parsed relations that everything else
    derives from (the staged match rows and the delivery fact table) are
    written once as reliable checkpoints to the session's checkpoint folder.
    Plans with many branches (a scorecard page draws on about ten relations)
    then read the parsed rows instead of parsing the bodies again in every
    branch, and the checkpoints survive the loss of an executor.
    """

    def __init__(self, spark: SparkSession, root: str, as_of=None, match: str | None = None,
                 materialized: bool = False):
        self.spark = spark
        self.root = root
        self.as_of = as_of
        self.match = match
        self.materialized = materialized

    def _keep(self, df: DataFrame) -> DataFrame:
        if not self.materialized:
            return df
        from creasebook.plans.build import materialize

        return materialize(df)

    # ---- inputs -------------------------------------------------------
    @cached_property
    def stage(self) -> DataFrame:
        """The arrival log; with ``match`` set, only the files whose id is that match.

        The id is a function of the path alone, so the restriction is applied
        in the scan, before any body is shuffled or parsed.
        """
        log = stg.read_stage(self.spark, self.root)
        if self.match is not None:
            from creasebook.functions.ids import match_id

            log = log.filter(match_id(F.col("path")) == F.lit(str(self.match)))
        return log

    @cached_property
    def requests(self) -> DataFrame:
        reqs = self.spark.read.parquet(f"{self.root}/scorecard_requests.parquet")
        return reqs.withColumn("requested_at", F.col("requested_at").cast("timestamp"))

    @cached_property
    def people(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/people.parquet")

    @cached_property
    def current(self) -> DataFrame:
        return stg.current_files(self.stage, self.as_of)

    def _docs(self, ddl: str) -> DataFrame:
        return stg.documents(self.current.select("path", "landed_at", "body"), ddl)

    @cached_property
    def raw_docs(self) -> DataFrame:
        return self._docs(schema.RAW_DOCUMENT)

    @cached_property
    def info_docs(self) -> DataFrame:
        """Match dimensions. They are a small part of each file, so they are parsed before the newest are found."""
        return stg.current_documents(self.stage, INFO_DOCUMENT, self.as_of)

    @cached_property
    def innings_docs(self) -> DataFrame:
        return self._docs(INNINGS_DOCUMENT)

    # ---- normalised relations ----------------------------------------
    @cached_property
    def staged(self) -> DataFrame:
        return self._keep(norm.staged_info(self.info_docs))

    @cached_property
    def events(self) -> DataFrame:
        return norm.match_events(self.staged)

    @cached_property
    def officials(self) -> DataFrame:
        return norm.match_officials(self.staged)

    @cached_property
    def outcomes(self) -> DataFrame:
        return norm.match_outcomes(self.staged)

    @cached_property
    def players(self) -> DataFrame:
        return norm.match_players(self.staged)

    @cached_property
    def toss(self) -> DataFrame:
        return norm.match_toss(self.staged)

    @cached_property
    def info(self) -> DataFrame:
        return norm.match_info(self.staged)

    @cached_property
    def squads(self) -> DataFrame:
        return norm.squads(self.players)

    @cached_property
    def deliveries(self) -> DataFrame:
        return self._keep(norm.deliveries(self.innings_docs))

    @cached_property
    def shared_deliveries(self) -> DataFrame:
        """The fact table hash-partitioned by innings, for plans with many branches.

        Every figure is keyed by a superset of (id, team): batter and bowler
        aggregates, their order windows, the innings aggregate and the fall
        of wickets all accept this partitioning, so each branch shuffles its
        columns once instead of once per aggregate and window.
        """
        return self.deliveries.repartition("id", "team")

    @cached_property
    def shared(self) -> DataFrame:
        """Ids that several current documents share."""
        return mat.shared_ids(self.staged.select("id"))

    # ---- figures --------------------------------------------------------
    def figures(self, deliveries: DataFrame | None = None) -> "Figures":
        return Figures(self, self.deliveries if deliveries is None else deliveries)


class Figures:
    """Batting, bowling and innings relations over one delivery relation."""

    def __init__(self, archive: Archive, deliveries: DataFrame):
        self.archive = archive
        self.deliveries = deliveries

    @cached_property
    def batting_score(self) -> DataFrame:
        return bat.batting_score(self.deliveries)

    @cached_property
    def bowling_score(self) -> DataFrame:
        return bowl.bowling_score(self.deliveries)

    @cached_property
    def dismissals(self) -> DataFrame:
        return bat.dismissals(self.deliveries)

    @cached_property
    def batting_scorecard(self) -> DataFrame:
        return bat.batting_scorecard(self.batting_score, self.dismissals)

    @cached_property
    def batter_order(self) -> DataFrame:
        return bat.batter_order(self.deliveries)

    @cached_property
    def batting_scorecard_ordered(self) -> DataFrame:
        """Batting rows with dismissals and positions; the position comes from windows, not a join."""
        rows = bat.with_dismissals(bat.batting_figures_ordered(self.deliveries), self.dismissals)
        return rows.select(
            "id", "meta_date", "team", "batter", "runs", "balls", "fours", "sixes", "sr", "status", "batter_order",
        )

    @cached_property
    def bowler_order(self) -> DataFrame:
        return bowl.bowler_order(self.deliveries)

    @cached_property
    def bowling_score_ordered(self) -> DataFrame:
        """Bowling figures with bowling order from windows over the figures, not a join."""
        return bowl.bowling_figures_ordered(self.deliveries)

    @cached_property
    def innings_score(self) -> DataFrame:
        return inn.innings_score(self.deliveries)

    @cached_property
    def score_line(self) -> DataFrame:
        return inn.score_line(self.innings_score)

    @cached_property
    def fall_of_wickets(self) -> DataFrame:
        return inn.fall_of_wickets(self.deliveries)

    @cached_property
    def extras_summary(self) -> DataFrame:
        return inn.extras_summary(self.deliveries)

    @cached_property
    def yet_to_bat(self) -> DataFrame:
        return bat.yet_to_bat(self.archive.squads, self.batting_scorecard_ordered)

    @cached_property
    def batting_card(self) -> DataFrame:
        return bat.batting_card(self.batting_scorecard_ordered)

    @cached_property
    def bowling_card(self) -> DataFrame:
        return bowl.bowling_card(self.bowling_score_ordered)

    @cached_property
    def batting_teams(self) -> DataFrame:
        return mat.batting_teams(self.batting_scorecard)

    @cached_property
    def innings_order(self) -> DataFrame:
        a = self.archive
        return mat.innings_order(self.batting_teams, a.toss, self.deliveries, a.shared)

    @cached_property
    def match_scorecard(self) -> DataFrame:
        a = self.archive
        return mat.match_scorecard(self.deliveries, a.staged, a.squads)


def year_of(col: str = "meta_date"):
    """Year of a ``yyyy-MM-dd`` creation date column."""
    from creasebook.functions.ids import iso_year

    return iso_year(F.col(col))
