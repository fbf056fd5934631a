"""Jobs over the landed feed ``match_feed``: snapshots, history, staging splits, audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake import schema
from matchlake.functions.columns import blank_to_null, strict_date, strict_integer
from matchlake.operators import current as C
from matchlake.operators import models as M
from matchlake.operators import normalize as N
from matchlake.plans.common import current_feed, read_feed, run_dir, table_counts
from matchlake.plans.warehouse import materialize

RECORD_FIELDS = schema.RECORD.fieldNames()


def latest_match_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Per match the state of its last-landed row and how many rows it has."""
    return C.latest_match_snapshot(read_feed(spark, root))


def feed_duplicate_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Per match with several rows: rows, distinct records, exact copies and landings.

    Rows are first collapsed to distinct full rows (with their multiplicity),
    then to distinct records (landing columns ignored); both steps are
    partially aggregated group-bys, so copies are folded before any shuffle.
    """
    feed = read_feed(spark, root)
    full = feed.groupBy("match_id", "batch_id", "received_at", *RECORD_FIELDS[1:]).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_record = full.groupBy("match_id", *RECORD_FIELDS[1:]).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("full_rows")
    )
    per_match = per_record.groupBy("match_id").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_records"),
        F.sum("full_rows").cast("long").alias("distinct_rows"),
    ).where(F.col("rows") > 1)
    landings = feed.groupBy("match_id").agg(F.count_distinct("received_at").alias("landings"))
    return per_match.join(landings, "match_id").select(
        "match_id", "rows", "distinct_records",
        (F.col("rows") - F.col("distinct_rows")).alias("exact_copies"), "landings",
    )


def match_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Periods of unchanged (status, home score, away score) per match, in landing order.

    A row starts a period when its state differs (NULL-safely) from the row
    landed just before it; copies landed at the same time have the same
    state and never start one. ``valid_to`` is the start of the next period.
    """
    feed = read_feed(spark, root).select(
        "match_id", "received_at",
        blank_to_null(F.col("match_status")).alias("match_status"),
        blank_to_null(F.col("match_hometeam_score")).alias("home_score"),
        blank_to_null(F.col("match_awayteam_score")).alias("away_score"),
    )
    w = Window.partitionBy("match_id").orderBy("received_at")
    state = ["match_status", "home_score", "away_score"]
    same = F.lit(True)
    for c in state:
        same = same & F.lag(c).over(w).eqNullSafe(F.col(c))
    starts = feed.withColumn("_first", F.lag("received_at").over(w).isNull()).withColumn(
        "_same", same
    ).where(F.col("_first") | ~F.col("_same"))
    return starts.select(
        "match_id",
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(w).alias("valid_to"),
        *state,
    )


def _staged(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return N.normalize(read_feed(spark, root))


def feed_flatten_parent(spark: SparkSession, root: str) -> DataFrame:
    """Parent staging table ``matches`` of every landed row, written and read back."""
    matches = N.flatten_parent(read_feed(spark, root))
    return materialize(spark, matches, f"{run_dir(spark, 'feed_flatten_parent')}/matches")


def feed_explode_children(spark: SparkSession, root: str) -> DataFrame:
    """Every list of every landed row as its own staging table; rows per table."""
    folder = run_dir(spark, "feed_explode_children")
    children = N.explode_children(read_feed(spark, root))
    written = {n: materialize(spark, df, f"{folder}/{n}") for n, df in children.items()}
    return table_counts(written)


def _child_rows(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    tables = N.explode_children(read_feed(spark, root))
    parts = [tables[n].select(F.lit(n).alias("table_name"), "*") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def staging_goalscorer(spark: SparkSession, root: str) -> DataFrame:
    return _child_rows(spark, root, ["goalscorer"])


def staging_cards(spark: SparkSession, root: str) -> DataFrame:
    return _child_rows(spark, root, ["cards"])


def staging_lineups(spark: SparkSession, root: str) -> DataFrame:
    return _child_rows(spark, root, [f"lineup_{s}_{n}" for s in schema.SIDES
                                     for n in ("starting_lineups", "substitutes")])


def staging_coaches(spark: SparkSession, root: str) -> DataFrame:
    return _child_rows(spark, root, [f"lineup_{s}_coach" for s in schema.SIDES])


def staging_substitutions(spark: SparkSession, root: str) -> DataFrame:
    return _child_rows(spark, root, [f"substitutions_{s}" for s in schema.SIDES])


def team_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Every (id, name, badge, country) variant of each team with its dates and uses."""
    v = M.team_variants(current_feed(spark, root))
    g = v.groupBy("team_id", "team_name", "badge", "country_id", "country_name").agg(
        F.min("match_date").alias("_first"), F.max("match_date").alias("_last"),
        F.count(F.lit(1)).alias("appearances"),
    )
    return g.select(
        "team_id", "team_name", "badge", "country_id", "country_name",
        strict_date(F.col("_first"), "match_date").alias("first_date"),
        strict_date(F.col("_last"), "match_date").alias("last_date"),
        "appearances",
    )


def player_team_history(spark: SparkSession, root: str) -> DataFrame:
    """Per (player, team) the first and last appearance dates and the appearance count."""
    v = M.player_variants(current_feed(spark, root))
    g = v.groupBy("player_key", "team").agg(
        F.min("match_date").alias("_first"), F.max("match_date").alias("_last"),
        F.count(F.lit(1)).alias("appearances"),
    )
    return g.select(
        strict_integer(F.col("player_key"), "bigint", "player_key").alias("player_id"),
        strict_integer(F.col("team"), "bigint", "team id").alias("team_id"),
        strict_date(F.col("_first"), "match_date").alias("first_date"),
        strict_date(F.col("_last"), "match_date").alias("last_date"),
        "appearances",
    )


def _list_size(c: Column) -> Column:
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c))


def coach_count_audit(spark: SparkSession, root: str) -> DataFrame:
    """Current records whose sides do not have exactly one coach, and the fact rows they give."""
    cur = current_feed(spark, root)
    h = _list_size(F.col("lineup")["home"]["coach"])
    a = _list_size(F.col("lineup")["away"]["coach"])
    return cur.select("match_id", h.alias("home_coaches"), a.alias("away_coaches")).where(
        (F.col("home_coaches") != 1) | (F.col("away_coaches") != 1)
    ).withColumn(
        "fact_rows",
        (F.greatest(F.lit(1), "home_coaches") * F.greatest(F.lit(1), "away_coaches")).cast("long"),
    )


def approx_distinct_players_by_season(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct lineup players per league and season.

    ``rsd`` is the relative standard deviation of the sketch; at 0.01 the
    estimate stays well inside 5% of the exact count. Sketches merge map-side,
    so a league holding most of the rows costs no more than the others.
    """
    cur = current_feed(spark, root)
    s = M.stacked_lists(cur, M.LINEUP_LISTS, {
        "league_id": blank_to_null(F.col("league_id")),
        "league_year": blank_to_null(F.col("league_year")),
    })
    return s.groupBy("league_id", "league_year").agg(
        F.approx_count_distinct(blank_to_null(F.col("e")["player_key"]), rsd).cast("double").alias("players_estimate"),
        F.count(F.lit(1)).alias("lineup_rows"),
    )


def feed_staging_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Stage every landed row, read the tables back and compare counts with the feed.

    Fails when a table's count differs from the count the records imply, or
    when a child row's match_id is missing from ``matches``.
    """
    feed = read_feed(spark, root)
    folder = run_dir(spark, "feed_staging_reconciliation")
    staged = {n: materialize(spark, df, f"{folder}/{n}") for n, df in N.normalize(feed).items()}
    expected = N.list_sizes(feed).unionByName(
        feed.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("matches").alias("table_name"), "row_count")
    ).withColumnRenamed("row_count", "expected_rows")
    got = table_counts(staged).withColumnRenamed("row_count", "staged_rows")
    result = expected.join(got, "table_name").select(
        "table_name", "expected_rows", "staged_rows",
        (F.col("expected_rows") == F.col("staged_rows")).alias("ok"),
    )
    rows = result.collect()
    bad = [r["table_name"] for r in rows if not r["ok"]]
    if bad or len(rows) != len(staged):
        raise RuntimeError(f"staging does not match the feed for tables: {sorted(bad)}")
    parent_keys = staged["matches"].select("match_id").distinct()
    orphans = None
    for n, df in staged.items():
        if n == "matches":
            continue
        k = df.select("match_id").distinct()
        orphans = k if orphans is None else orphans.unionByName(k)
    missing = orphans.distinct().join(parent_keys, orphans["match_id"].eqNullSafe(parent_keys["match_id"]), "left_anti")
    if not missing.isEmpty():
        raise RuntimeError("child staging rows refer to matches missing from the parent table")
    return spark.createDataFrame(rows, result.schema)
