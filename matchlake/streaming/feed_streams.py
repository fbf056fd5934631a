"""Structured Streaming versions of the loads and reports.

The landed feed and the provider responses are read as file streams. Each
micro-batch is applied with ``foreachBatch`` to tables under the job's
folder, with rules that make replaying a batch harmless (a batch replayed
after a failure changes nothing), and the query's checkpoint records which
files were consumed, so a stopped stream resumes where it left off.

Current records use Spark's streaming aggregation: the state store keeps,
per match, the row with the latest ``received_at`` (no watermark, so late
rows are never dropped), and each micro-batch emits only the matches it
changed. Those are merged into a current-state table partitioned by season
year, and the reports, kept in season-partitioned tables too, are rebuilt
only for the seasons a micro-batch touched.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake import schema
from matchlake.functions.columns import blank_to_null, strict_integer
from matchlake.functions.lineage import cut_lineage
from matchlake.operators import models as M
from matchlake.operators import reports as R
from matchlake.plans import loads as L
from matchlake.plans import storage
from matchlake.plans.common import run_dir
from matchlake.sources.tables import read_table


def read_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Table ``name`` of ``root`` as a file stream; every new Parquet file is new input.

    ``root`` may hold ``<name>.parquet`` itself or a folder of that name
    with many files.
    """
    root = root.rstrip("/")
    static = read_table(spark, root, name)
    r = spark.readStream.schema(static.schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    if storage.exists(spark, f"{root}/{name}.parquet") and _is_dir(spark, f"{root}/{name}.parquet"):
        return r.parquet(f"{root}/{name}.parquet")
    return r.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _is_dir(spark: SparkSession, path: str) -> bool:
    p, fs = storage._fs(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def run_stream(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "update") -> None:
    """Run ``stream`` over everything available now, then stop (restartable from ``checkpoint``)."""
    q = (stream.writeStream.outputMode(output_mode).foreachBatch(sink)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def current_state_stream(feed: DataFrame) -> DataFrame:
    """Per match the latest-landed record, as a streaming aggregation."""
    rec = F.struct("received_at", "batch_id", *schema.RECORD.fieldNames()[1:])
    return feed.groupBy("match_id").agg(F.max_by(rec, F.col("received_at")).alias("r")).select("match_id", "r.*")


def merge_current(spark: SparkSession, updates: DataFrame, path: str) -> DataFrame:
    """Merge updated current records into the current-state table at ``path``.

    Keeps the latest ``received_at`` per match, so replays and any batch
    order give the same table; only the season partitions the updates touch
    are rewritten (see :func:`matchlake.plans.loads.upsert_seasons`).
    """
    return L.upsert(spark, path, updates, order=[F.col("received_at").desc()])


def maintain_current(spark: SparkSession, root: str, folder: str,
                     on_batch: Callable[[DataFrame, list[str]], None] | None = None,
                     max_files: int | None = None) -> DataFrame:
    """Stream the landed feed into the current-state table; returns the final state.

    ``on_batch`` is called after each merge with the new state and the
    season partitions the merge rewrote.
    """
    state_path = f"{folder}/current"

    def sink(batch: DataFrame, epoch: int) -> None:
        state, touched = L.upsert_seasons(spark, state_path, batch, order=[F.col("received_at").desc()])
        if on_batch is not None and touched:
            on_batch(state, touched)

    run_stream(current_state_stream(read_stream(spark, root, "match_feed", max_files)), sink,
               f"{folder}/_checkpoint")
    latest = L.read_state(spark, state_path)
    if latest is None:
        latest = spark.createDataFrame([], schema.LANDED)
    return latest


def streaming_match_state(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Current state per match from the landed feed read as a stream."""
    state = maintain_current(spark, root, run_dir(spark, "streaming_match_state"), max_files=max_files)
    return state.select(
        "match_id", "received_at", "batch_id",
        blank_to_null(F.col("match_status")).alias("match_status"),
        blank_to_null(F.col("match_hometeam_score")).alias("home_score"),
        blank_to_null(F.col("match_awayteam_score")).alias("away_score"),
    )


def _season_of_facts() -> Column:
    """Season partition of a fact row (its league_year was blank-nulled)."""
    return F.coalesce(F.col("league_year"), F.lit("none")).alias(L.BUCKET)


def _renamed_team_seasons(spark: SparkSession, state: DataFrame, touched: list[str],
                          folder: str) -> tuple[DataFrame, list[str]]:
    """Rebuild dim_teams; return it and the seasons of teams whose name changed since the last batch.

    The first date of every team variant is kept per season in a table
    partitioned by season year, and only the ``touched`` seasons are
    recounted; dim_teams is then picked from that compact table rather than
    from the whole current state. A newly landed old record can give a team
    an earlier name, which then shows in every season the team played, not
    only in the record's own.
    """
    variants_path, teams_path = f"{folder}/team_variants", f"{folder}/teams"
    part = state.where(L.season_bucket().isin(touched)).withColumn(L.BUCKET, L.season_bucket())
    L.replace_season_partitions(spark, M.team_variant_dates(part, [L.BUCKET]), variants_path, touched)
    dates = L.read_season_table(spark, variants_path)
    previous = storage.read_latest(spark, teams_path)
    teams = storage.write_version(spark, M.earliest_team_variant(dates), teams_path)
    if previous is None:
        return teams, []
    n, p = teams.alias("n"), previous.alias("p")
    renamed = n.join(p, F.col("n.id").eqNullSafe(F.col("p.id")), "full_outer").where(
        ~F.col("n.team_name").eqNullSafe(F.col("p.team_name"))
    ).select(F.coalesce(F.col("n.id"), F.col("p.id")).alias("id"))
    sides = state.select(
        L.season_bucket().alias(L.BUCKET),
        F.explode(F.array(
            strict_integer(blank_to_null(F.col("match_hometeam_id")), "int", "team id"),
            strict_integer(blank_to_null(F.col("match_awayteam_id")), "int", "team id"),
        )).alias("id"),
    )
    hit = sides.join(renamed, sides["id"].eqNullSafe(renamed["id"]), "left_semi").select(L.BUCKET).distinct()
    return teams, sorted(r[0] for r in hit.collect())


def streaming_league_table(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Corrected per-season standings kept current while landed records stream in.

    The standings live in a table partitioned by season year. After each
    micro-batch only the seasons the merge touched, and the seasons of teams
    whose dimension name changed, are recomputed and replaced.
    """
    folder = run_dir(spark, "streaming_league_table")
    report = f"{folder}/report"

    def refresh(state: DataFrame, touched: list[str]) -> None:
        teams, renamed = _renamed_team_seasons(spark, state, touched, folder)
        seasons = sorted(set(touched) | set(renamed))
        part = state.where(L.season_bucket().isin(seasons))
        table = R.league_table(M.fact_matches(part), teams, by=R.SEASON, complete=True)
        L.replace_season_partitions(spark, table.withColumn(L.BUCKET, _season_of_facts()), report, seasons)

    maintain_current(spark, root, folder, refresh, max_files)
    return L.read_season_table(spark, report)


def streaming_referee_cards(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Cards per referee kept current; a newer record of a match replaces its cards.

    Card counts are kept per (season, referee) in a table partitioned by
    season year; each micro-batch recounts only the seasons it touched, and
    the report sums the seasons.
    """
    folder = run_dir(spark, "streaming_referee_cards")
    counts = f"{folder}/counts"

    def refresh(state: DataFrame, touched: list[str]) -> None:
        part = state.where(L.season_bucket().isin(touched))
        per_match = M.fact_match_cards(part).groupBy("match_id").agg(F.count("card_id").alias("n"))
        facts = M.fact_matches(part).select("match_id", "referee", _season_of_facts())
        per_season = facts.join(per_match, "match_id").groupBy(L.BUCKET, "referee").agg(
            F.sum("n").cast("long").alias("count"))
        L.replace_season_partitions(spark, per_season, counts, touched)

    maintain_current(spark, root, folder, refresh, max_files)
    c = L.read_season_table(spark, counts)
    return c.groupBy("referee").agg(F.sum("count").cast("long").alias("count")).orderBy(
        F.col("count").desc(), F.col("referee").asc_nulls_last())


def ingest_responses(spark: SparkSession, root: str, folder: str, max_files: int | None = None) -> dict[str, DataFrame]:
    """Stream provider responses into staging under ``folder``, rejected ones to ``_quarantine``.

    Each micro-batch appends, per staging table, only rows of matches the
    table does not hold yet (the first response of a match wins), and adds
    rejected responses not yet quarantined. Both rules skip what a replayed
    batch already wrote, so appends happen once across restarts.
    """
    from matchlake.plans.loads import incremental_append
    from matchlake.plans.responses import quarantine_rejected, staging_tables
    from matchlake.sources import responses as S

    def sink(batch: DataFrame, epoch: int) -> None:
        quarantine_rejected(spark, batch, f"{folder}/_quarantine")
        recs = cut_lineage(S.decode_records(S.classify_responses(batch)).select(
            "response_id", "element_index", F.col("requested_at").alias("received_at"), "record"))
        if recs.isEmpty():
            return
        for name, rows in staging_tables(recs, carry=("received_at", "response_id")).items():
            drop = ("response_id",) if name == "matches" else ("received_at", "response_id")
            incremental_append(spark, rows, f"{folder}/{name}", ["received_at", "response_id"], drop=drop)

    run_stream(read_stream(spark, root, "api_responses", max_files), sink, f"{folder}/_checkpoint", "append")
    out = {}
    for n in [*schema.STAGING_TABLES, "_quarantine"]:
        t = storage.read_if_exists(spark, f"{folder}/{n}")
        if t is not None:
            out[n] = t
    return out


def streaming_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the responses into empty staging; rows per staging table and in quarantine."""
    tables = ingest_responses(spark, root, run_dir(spark, "streaming_feed_ingest"))
    rows = [("quarantine" if n == "_quarantine" else n, df.count()) for n, df in tables.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")
