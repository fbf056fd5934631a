"""The three steps of a season refresh: load staging, rebuild the warehouse, export reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.operators import models as M
from matchlake.operators import reports as R
from matchlake.operators.current import current_records
from matchlake.plans.common import current_feed, guard_overwrite, run_dir
from matchlake.plans.warehouse import materialize, save_model

# CSV options that make a report file read back unchanged: quotes doubled
# inside quoted values, spaces kept, NULL as an empty field.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true"}


def transform(spark: SparkSession, current: DataFrame, target: str) -> dict[str, DataFrame]:
    """Build the seven models from ``current`` and replace each table under ``target``.

    A failed cast in any model raises and stops the run; a model's table is
    written by one atomic job, so no partial table is left behind. Returns
    the tables read back with their declared column order and types.
    """
    models = M.build_models(current)
    return {name: save_model(spark, name, df, target) for name, df in models.items()}


def transform_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the seven warehouse tables from the landed feed; rows written per table."""
    folder = run_dir(spark, "transform_warehouse")
    current = materialize(spark, current_feed(spark, root), f"{folder}/_current")
    tables = transform(spark, current, folder)
    return _counts(spark, {n: t for n, t in tables.items()}, "table_name")


def _counts(spark: SparkSession, tables: dict[str, DataFrame], name_col: str) -> DataFrame:
    rows = [(n, df.count()) for n, df in tables.items()]
    return spark.createDataFrame(rows, f"{name_col} string, row_count bigint")


def build_reports(models: dict[str, DataFrame], by: Sequence[str] = ()) -> dict[str, DataFrame]:
    """The four reports over built models, pooled or per ``by`` group."""
    fm, teams = models["fact_matches"], models["dim_teams"]
    return {
        "league_table": R.league_table(fm, teams, by=by),
        "away_goals": R.away_goals(fm, teams, by=by),
        "referee_cards": R.referee_cards(fm, models["fact_match_cards"], by=by),
        "top_scorers": R.top_scorers(fm, models["fact_match_goalscorers"], models["dim_players"], teams, by=by),
    }


def write_report(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                 order: Sequence[str] = ()) -> None:
    """Write one report as CSV under ``path``, replacing an earlier one.

    Pooled reports are small and already ordered; they are written as one
    part file by merging their sorted partitions in order. A report split by
    ``partition_by`` is clustered by its groups and sorted inside each by
    ``order``, so each group's file holds its rows in report order.
    """
    guard_overwrite(path)
    w = df
    if partition_by:
        w = df.repartition(*partition_by).sortWithinPartitions(*partition_by, *order)
        w.write.mode("overwrite").options(**CSV_OPTIONS).partitionBy(*partition_by).csv(path)
    else:
        w.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_report(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def export_reports(spark: SparkSession, reports: dict[str, DataFrame], target: str) -> DataFrame:
    """Write each report to ``target/<name>``; rows written per report."""
    for name, df in reports.items():
        write_report(df, f"{target}/{name}")
    return _counts(spark, {n: read_report(spark, f"{target}/{n}", df.schema) for n, df in reports.items()},
                   "report_name")


def _feed_models(spark: SparkSession, root: str, job: str) -> tuple[dict[str, DataFrame], str]:
    """Models over the landed feed's current records.

    The records, and the two models that several reports read, are written once as tables and shared.
    """
    folder = run_dir(spark, job)
    current = materialize(spark, current_feed(spark, root), f"{folder}/_current")
    models = M.build_models(current)
    return models | {n: materialize(spark, models[n], f"{folder}/_{n}") for n in ("fact_matches", "dim_teams")}, folder


def analytics_reports_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the four reports of the landed feed's warehouse as CSV folders."""
    models, folder = _feed_models(spark, root, "analytics_reports_export")
    return export_reports(spark, build_reports(models), f"{folder}/reports")


BY_SEASON_NAMES = {
    "league_table": ("league_table_by_season", ["position"]),
    "away_goals": ("away_goals_by_season", ["rank"]),
    "referee_cards": ("referee_cards_by_season", ["rank"]),
    "top_scorers": ("top_scorers_by_season", ["rank"]),
}


def analytics_by_season_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the four per-season reports as CSV folders split by league and season."""
    models, folder = _feed_models(spark, root, "analytics_by_season_export")
    reports = build_reports(models, by=R.SEASON)
    rows = []
    for base, df in reports.items():
        name, order = BY_SEASON_NAMES[base]
        path = f"{folder}/reports/{name}"
        write_report(df, path, R.SEASON, order)
        rows.append((name, read_report(spark, path, df.schema).count()))
    return spark.createDataFrame(rows, "report_name string, row_count bigint")


def season_refresh(spark: SparkSession, root: str, target: str, quarantine_casts: bool = True) -> DataFrame:
    """Load accepted responses to staging, rebuild the warehouse from them, export the reports.

    Stops at the first failing step. Records are current by request time;
    on equal times the later response and element win. Records with a value
    that would fail a strict cast, in their goals, cards and lineups too, are
    listed in ``cast_quarantine`` under ``target`` and kept out of the
    warehouse; without ``quarantine_casts`` they fail the run.
    """
    from matchlake.plans.common import read_plan, read_responses
    from matchlake.plans.responses import RECORD_ID, extract_load, quarantine_uncastable
    from matchlake.sources import responses as S

    staged = extract_load(spark, root, f"{target}/staging")
    rows = [("staging", n, df.count()) for n, df in staged.items()]

    recs = S.decode_records(S.classify_responses(read_responses(spark, root)))
    recs = recs.join(read_plan(spark, root).select("window_id"), "window_id", "left_semi")
    typed = S.typed_records(recs.withColumnRenamed("requested_at", "received_at"), [*RECORD_ID, "received_at"])
    if quarantine_casts:
        typed = quarantine_uncastable(spark, materialize(spark, typed, f"{target}/_typed"), f"{target}/cast_quarantine")
    current = current_records(typed, [F.col("response_id").desc(), F.col("element_index").desc()])
    current = materialize(spark, current.drop(*RECORD_ID), f"{target}/_current")
    models = transform(spark, current, f"{target}/warehouse")
    rows += [("model", n, df.count()) for n, df in models.items()]

    reports = build_reports(models)
    counts = export_reports(spark, reports, f"{target}/reports").collect()
    rows += [("report", r["report_name"], r["row_count"]) for r in counts]
    return spark.createDataFrame(rows, "kind string, name string, row_count bigint")


def season_refresh_entry(spark: SparkSession, root: str) -> DataFrame:
    """The whole run from the request plan and its responses to the report files."""
    return season_refresh(spark, root, run_dir(spark, "season_refresh_entry"))


def season_refresh_quarantined(spark: SparkSession, root: str) -> DataFrame:
    """The whole run, with the number of quarantined values as one more row.

    A provider record with a round such as ``Final`` or a kick-off such as
    ``25:61`` doesn't stop the refresh; it is listed in ``cast_quarantine``
    and the current record of its match comes from the remaining records.
    """
    target = run_dir(spark, "season_refresh_quarantined")
    written = season_refresh(spark, root, target)
    values = spark.read.parquet(f"{target}/cast_quarantine").count()
    return written.unionByName(spark.createDataFrame([("quarantine", "cast_quarantine", values)], written.schema))


# Staging and warehouse tables a SQL statement can name.
DEFAULT_SQL = """
SELECT m.league_id, m.league_year, count(*) AS matches, sum(g.goals) AS goals
FROM fact_matches m
LEFT JOIN (SELECT match_id, count(*) AS goals FROM fact_match_goalscorers GROUP BY match_id) g
  ON g.match_id = m.match_id
GROUP BY m.league_id, m.league_year
"""


def register_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def warehouse_sql_scan(spark: SparkSession, root: str, sql: str = DEFAULT_SQL) -> DataFrame:
    """Run ``sql`` over the staging tables and warehouse models of the landed feed.

    Staging tables (``matches``, ``goalscorer``, ...) are the split of every
    landed row; models are built from the current records. All are
    registered as temporary views of this session.
    """
    from matchlake.operators import normalize as N
    from matchlake.plans.common import read_feed

    staging = N.normalize(read_feed(spark, root))
    models = M.build_models(current_feed(spark, root))
    register_tables(spark, {**staging, **models})
    return spark.sql(sql)
