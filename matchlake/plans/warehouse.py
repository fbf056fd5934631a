"""Warehouse tables and reports over the current records of the landed feed.

The current records are the input of every model. A job that builds more
than one model writes them once as a Parquet table under the run folder and
reads that back, so the landed feed is scanned and shuffled once per run and
a lost executor recomputes from the written table, not from the feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from matchlake.operators import models as M
from matchlake.operators import reports as R
from matchlake.operators.current import current_records, keep_lists
from matchlake.operators.integrity import flag_failures, integrity_tests
from matchlake.operators.players import player_stats
from matchlake.operators.ratings import team_ratings
from matchlake.plans.common import current_feed, guard_overwrite, read_feed, run_dir

# Partition columns of the written fact_matches table.
FACT_PARTITIONS = ("league_id", "league_year")


def materialize(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet under ``folder`` and return the table read back."""
    guard_overwrite(folder)
    df.write.mode("overwrite").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def save_model(spark: SparkSession, name: str, df: DataFrame, folder: str) -> DataFrame:
    """Write a model as a table and read it back with its declared columns and types.

    ``fact_matches`` is partitioned by league and season. Reading by path
    would move the partition columns last and retype them, so the table is
    read with the model's own schema and put back in its column order.
    """
    path = f"{folder}/{name}"
    guard_overwrite(path)
    if name == "fact_matches":
        # Rows of a season go to few tasks, so each season folder gets few
        # files; AQE splits a season too big for one task and merges small ones.
        df.hint("rebalance", *FACT_PARTITIONS).write.mode("overwrite").partitionBy(*FACT_PARTITIONS).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)
    return read_model(spark, path, df.schema)


def read_model(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _current(spark: SparkSession, root: str, shared: bool, job: str,
             lists: Sequence[str] | None = None) -> tuple[DataFrame, str]:
    folder = run_dir(spark, job)
    cur = current_feed(spark, root) if lists is None else current_records(keep_lists(read_feed(spark, root), lists))
    if shared:
        cur = materialize(spark, cur, f"{folder}/current")
    return cur, folder


def _model_job(name: str, **kw):
    def job(spark: SparkSession, root: str) -> DataFrame:
        cur, folder = _current(spark, root, False, name)
        return save_model(spark, name, M.MODELS[name](cur, **kw), folder)
    job.__name__ = name
    job.__doc__ = f"Build and write the {name} table from the current records under ``root``."
    return job


fact_matches = _model_job("fact_matches")
fact_match_goalscorers = _model_job("fact_match_goalscorers")
fact_match_player_lineups = _model_job("fact_match_player_lineups")
fact_match_cards = _model_job("fact_match_cards")
dim_teams = _model_job("dim_teams")
dim_players = _model_job("dim_players")
dim_coaches = _model_job("dim_coaches")


def fact_matches_one_coach(spark: SparkSession, root: str) -> DataFrame:
    """fact_matches keeping the lowest coach id per side: one row per match."""
    return M.fact_matches(current_feed(spark, root), one_coach=True)


class Warehouse:
    """The models of one run over shared current records, built on first use.

    ``lists`` names the nested lists that the models of the run read; all by default.
    """

    def __init__(self, spark: SparkSession, root: str, job: str, current: DataFrame | None = None,
                 lists: Sequence[str] | None = None):
        self.spark = spark
        if current is None:
            current, self.folder = _current(spark, root, True, job, lists)
        else:
            self.folder = run_dir(spark, job)
        self.current = current
        self._models: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._models:
            if name == "fact_matches_one_coach":
                self._models[name] = M.fact_matches(self.current, one_coach=True)
            else:
                self._models[name] = M.MODELS[name](self.current)
        return self._models[name]


def _season(by_season: bool) -> tuple[str, ...]:
    return R.SEASON if by_season else ()


def league_table(spark: SparkSession, root: str, by_season: bool = False, complete: bool = False) -> DataFrame:
    """Standings from fact_matches and dim_teams (per-side rules unless ``complete``)."""
    w = Warehouse(spark, root, "league_table", lists=["coach"])
    return R.league_table(w["fact_matches"], w["dim_teams"], by=_season(by_season), complete=complete)


def league_table_complete(spark: SparkSession, root: str) -> DataFrame:
    return league_table(spark, root, complete=True)


def league_table_by_season(spark: SparkSession, root: str) -> DataFrame:
    return league_table(spark, root, by_season=True)


def league_table_complete_by_season(spark: SparkSession, root: str) -> DataFrame:
    return league_table(spark, root, by_season=True, complete=True)


def head_to_head_table(spark: SparkSession, root: str) -> DataFrame:
    """Standings per league and season with matches between level teams deciding first."""
    w = Warehouse(spark, root, "head_to_head_table", lists=["coach"])
    return R.head_to_head_table(w["fact_matches"], w["dim_teams"])


def team_elo_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Strength of each league's teams after all finished matches."""
    w = Warehouse(spark, root, "team_elo_ratings", lists=["coach"])
    return team_ratings(w["fact_matches_one_coach"])


def player_season_stats(spark: SparkSession, root: str) -> DataFrame:
    """Appearances, goals, assists and cards of every player per league and season."""
    w = Warehouse(spark, root, "player_season_stats")
    return player_stats(w.current, w["fact_matches_one_coach"], w["dim_players"])


def warehouse_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Key and reference tests over the seven warehouse tables; warns of those that fail."""
    w = Warehouse(spark, root, "warehouse_integrity_check",
                  lists=["goalscorer", "cards", "starting_lineups", "substitutes", "coach"])
    tables = {name: save_model(spark, name, w[name], w.folder) for name in M.MODELS}
    return flag_failures(materialize(spark, integrity_tests(tables), f"{w.folder}/integrity_tests"))


def league_table_as_of_round(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root, "league_table_as_of_round", lists=["coach"])
    return R.league_table_as_of_round(w["fact_matches"], w["dim_teams"])


def away_goals(spark: SparkSession, root: str, by_season: bool = False) -> DataFrame:
    w = Warehouse(spark, root, "away_goals", lists=["coach"])
    return R.away_goals(w["fact_matches"], w["dim_teams"], by=_season(by_season))


def away_goals_by_season(spark: SparkSession, root: str) -> DataFrame:
    return away_goals(spark, root, by_season=True)


def referee_cards(spark: SparkSession, root: str, by_season: bool = False) -> DataFrame:
    w = Warehouse(spark, root, "referee_cards", lists=["coach", "cards"])
    return R.referee_cards(w["fact_matches"], w["fact_match_cards"], by=_season(by_season))


def referee_cards_by_season(spark: SparkSession, root: str) -> DataFrame:
    return referee_cards(spark, root, by_season=True)


def top_scorers(spark: SparkSession, root: str, by_season: bool = False, collation: str | None = None) -> DataFrame:
    w = Warehouse(spark, root, "top_scorers", lists=["coach", "goalscorer", "starting_lineups", "substitutes"])
    return R.top_scorers(w["fact_matches"], w["fact_match_goalscorers"], w["dim_players"], w["dim_teams"],
                         by=_season(by_season), collation=collation)


def top_scorers_by_season(spark: SparkSession, root: str) -> DataFrame:
    return top_scorers(spark, root, by_season=True)


def top_scorers_unicode_order(spark: SparkSession, root: str) -> DataFrame:
    """top_scorers with names ordered by the Unicode collation (root locale)."""
    return top_scorers(spark, root, collation="UNICODE")


def league_season_totals(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root, "league_season_totals", lists=["coach", "goalscorer", "cards"])
    return R.league_season_totals(w["fact_matches_one_coach"], w["fact_match_goalscorers"], w["fact_match_cards"])


def league_table_invariants(spark: SparkSession, root: str) -> DataFrame:
    """Balance check of the corrected per-season standings; fails when a season is off."""
    w = Warehouse(spark, root, "league_table_invariants", lists=["coach"])
    table = R.league_table(w["fact_matches"], w["dim_teams"], by=R.SEASON, complete=True)
    return R.league_table_invariants(table)
