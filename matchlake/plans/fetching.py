"""Fetching request windows: raw replies are landed first, then staged; and what to fetch next.

Landed replies are also the ledger of the fetch. A window counts as loaded once one
of its landed replies is accepted, so a run that was stopped goes on where it
was, and a rerun asks for nothing that is there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.columns import blank_to_null
from matchlake.functions.lineage import cut_lineage
from matchlake.operators.relational import first_row_per_key
from matchlake.plans import storage
from matchlake.plans.common import read_feed, read_plan, read_responses, run_dir
from matchlake.plans.loads import feed_candidates, response_candidates, upsert_order
from matchlake.plans.responses import staging_tables
from matchlake.plans.warehouse import materialize
from matchlake.sources import responses as S
from matchlake.sources.windowed import HttpTransport, Window, fetch_feed, record_replies

#: Columns of a landed reply.
REPLY = ("response_id bigint, window_id bigint, league_id bigint, date_from string, date_to string, "
         "requested_at timestamp, status_code int, body string")
REPLY_COLUMNS = [column.split()[0] for column in REPLY.split(", ")]

#: Takes request windows (``window_id``, ``league_id``, ``date_from``, ``date_to``) and returns their replies.
Transport = Callable[[DataFrame], DataFrame]


def replay(recorded: DataFrame) -> Transport:
    """A transport that answers each window with the replies recorded for it."""
    def fetch(windows: DataFrame) -> DataFrame:
        return recorded.join(windows.select("window_id"), "window_id", "left_semi")
    return fetch


def over_http(transport: HttpTransport, requests_at_once: int = 8) -> Transport:
    """A transport that sends one request for each window, and repeats it while the reply isn't accepted.

    At most ``requests_at_once`` tasks send requests. The key stays in the file
    that ``transport`` names; it is in no column, plan or message.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import datetime as dt

        for batch in batches:
            for row in batch.to_pylist():
                window = Window(row["window_id"], row["league_id"], row["date_from"], row["date_to"])
                for reply in transport.tries(window):
                    now = dt.datetime.now(dt.timezone.utc)
                    yield pa.RecordBatch.from_pylist(
                        [{**row, "requested_at": now, "status_code": reply.status, "body": reply.body}],
                        pa.schema([*batch.schema, ("requested_at", pa.timestamp("us", "UTC")),
                                   ("status_code", pa.int32()), ("body", pa.string())]))

    def fetch(windows: DataFrame) -> DataFrame:
        rows = windows.select("window_id", "league_id", "date_from", "date_to").repartition(requests_at_once)
        replies = rows.mapInArrow(send, REPLY.removeprefix("response_id bigint, "))
        return replies.withColumn("response_id", F.xxhash64("window_id", "requested_at", F.lit("reply")))
    return fetch


def window_states(plan: DataFrame, replies: DataFrame) -> DataFrame:
    """``window_id``, number of ``replies``, ``state`` and accepted ``records`` of every planned window.

    The state is ``loaded`` with an accepted reply, ``failed`` with rejected
    ones only and ``no_reply`` without any.
    """
    per_window = S.classify_responses(replies).groupBy("window_id").agg(
        F.count(F.lit(1)).alias("replies"), F.max("accepted").alias("accepted"), F.sum("record_count").alias("records"))
    state = F.when(F.col("accepted"), "loaded").when(F.col("replies") > 0, "failed").otherwise("no_reply")
    return plan.select("window_id").join(per_window, "window_id", "left").select(
        "window_id", F.coalesce("replies", F.lit(0)).alias("replies"), state.alias("state"),
        F.coalesce("records", F.lit(0)).alias("records"))


def land_replies(spark: SparkSession, plan: DataFrame, transport: Transport, landed: str) -> DataFrame:
    """Request the windows of ``plan`` that aren't loaded, and add their replies to the table at ``landed``.

    Replies are stored unchanged, rejected ones too, before anything parses
    them. Replies that the table already holds are not added again. Returns the
    whole table.
    """
    known = storage.read_if_exists(spark, landed)
    if known is None:
        known = spark.createDataFrame([], REPLY)
    loaded = window_states(plan, known).where("state = 'loaded'")
    # Written down first, so that a retried task asks for the same windows.
    wanted = cut_lineage(plan.join(loaded, "window_id", "left_anti"))
    replies = transport(wanted).select(*REPLY_COLUMNS).join(known.select("response_id"), "response_id", "left_anti")
    storage.commit_append(spark, landed, storage.write_append(replies.select(*REPLY_COLUMNS), landed))
    return storage.read_if_exists(spark, landed, known.schema)


def fetch_and_load(spark: SparkSession, plan: DataFrame, transport: Transport, target: str) -> DataFrame:
    """Land the replies of all windows not loaded yet and rebuild staging from everything landed.

    Replies are in ``api_responses`` under ``target`` and staging tables in
    ``staging``. Windows without an accepted reply don't stop the others.
    Returns :func:`window_states`.
    """
    landed = land_replies(spark, plan, transport, f"{target}/api_responses")
    classified = S.classify_responses(landed)
    materialize(spark, S.unread_records(classified), f"{target}/staging/_unread_records")
    records = cut_lineage(S.decode_records(classified).select("response_id", "element_index", "record"))
    for name, table in staging_tables(records).items():
        materialize(spark, table, f"{target}/staging/{name}")
    return window_states(plan, landed)


def fetch_land_load(spark: SparkSession, root: str) -> DataFrame:
    """Fetch all planned windows by replaying recorded replies; what became of each window."""
    return fetch_and_load(spark, read_plan(spark, root), replay(read_responses(spark, root)), run_dir(spark, "fetch_land_load"))


def feed_windowed_source(spark: SparkSession, root: str) -> DataFrame:
    """Records of all planned windows, each fetched by a task of its own from the replies recorded for it."""
    replies = record_replies(read_responses(spark, root), run_dir(spark, "replies"))
    return fetch_feed(spark, f"{root.rstrip('/')}/fetch_plan.parquet", replies).select(
        "window_id", "response_id", "element_index", "match_id", "league_id", "match_date", "record")


# What to fetch next ------------------------------------------------------------------------------


def open_matches(spark: SparkSession, root: str) -> DataFrame:
    """``league_id``, ``match_date`` and number ``n`` of matches whose current record isn't final.

    A record without a status, or at half time, isn't final.
    """
    fields = ["match_id", "league_id", "match_date", "match_status"]
    order = ["received_at", "source_rank", "response_id", "element_index"]
    fetched = S.decode_records(S.classify_responses(read_responses(spark, root)))
    candidates = feed_candidates(read_feed(spark, root)).select(*fields, *order).unionByName(
        response_candidates(fetched).select(*fields, *order))
    status = blank_to_null(F.col("match_status"))
    return first_row_per_key(candidates, ["match_id"], upsert_order()).where(
        status.isNull() | (status == "Half Time")).groupBy(
        F.expr("try_cast(league_id AS bigint)").alias("league_id"),
        F.expr("try_to_date(match_date, 'yyyy-MM-dd')").alias("match_date")).agg(F.count(F.lit(1)).alias("n"))


def matches_in_windows(windows: DataFrame, matches: DataFrame) -> DataFrame:
    """``window_id`` and number of ``matches`` (``league_id``, ``match_date``, ``n``) in each window that has any.

    Windows and matches meet by league and month, and only then by date, so
    a league's matches are compared with the few windows of their month.
    """
    def month(date: Column) -> Column:
        return F.trunc(date, "month")

    first, last = F.to_date("date_from"), F.to_date("date_to")
    spread = windows.where(first <= last).select("window_id", "league_id", first.alias("first"), last.alias("last"), F.explode(
        F.sequence(month(first), month(last), F.expr("interval 1 month"))).alias("month"))
    return spread.join(matches.withColumn("month", month(F.col("match_date"))), ["league_id", "month"]).where(
        F.col("match_date").between(F.col("first"), F.col("last"))).groupBy("window_id").agg(
        F.sum("n").alias("open_matches"))


def refetch_plan(spark: SparkSession, root: str) -> DataFrame:
    """The planned windows to request again, and why: ``untried``, ``failed`` or ``open``.

    A window is open while a match in it has no final record.
    """
    plan = read_plan(spark, root)
    states = window_states(plan, read_responses(spark, root)).select("window_id", "state")
    reason = F.when(F.col("state") == "no_reply", "untried").when(F.col("state") == "failed", "failed").when(
        F.col("open_matches") > 0, "open")
    return plan.join(states, "window_id").join(matches_in_windows(plan, open_matches(spark, root)), "window_id", "left").select(
        "window_id", "league_id", "date_from", "date_to", reason.alias("reason"),
        F.coalesce("open_matches", F.lit(0)).alias("open_matches")).where(F.col("reason").isNotNull())
