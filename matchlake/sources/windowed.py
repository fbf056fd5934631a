"""Distributed fetch of the match records of each planned league and date window.

``FeedWindowSource`` is a Python data source with one input partition per
window of the request plan, so windows are fetched in parallel on the
executors. A transport answers each request with its sequence of tries; a
try is accepted when its status is 200 and its body is a JSON array, and
every accepted try yields its records. A window whose tries were all
rejected fails its task, and Spark retries the task; an untried window
yields nothing.

The request carries a secret key. It is never an option of the source, so it
never shows in plans; the HTTP transport reads it from a file on the
executor at request time, and error messages name only the window id.
"""

from __future__ import annotations

import json
import sys
import time
import urllib.parse
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from matchlake.sources import responses as S

ACTION = "get_events"
OUTPUT = ("window_id bigint, response_id bigint, element_index int, match_id string, "
          "league_id string, match_date string, record_json string")


@dataclass(frozen=True)
class Window:
    window_id: int
    league_id: int
    date_from: str
    date_to: str


@dataclass(frozen=True)
class Reply:
    """One try: the response id (when the transport has one), status and body."""

    response_id: int | None
    status: int
    body: str


class ReplayTransport:
    """Answers a window with the replies recorded for it, in request order.

    ``path`` is a folder written by :func:`record_replies`; a window opens only
    the files of its own replies.
    """

    def __init__(self, path: str):
        self.path = path

    def tries(self, window: Window) -> Iterator[Reply]:
        import pyarrow.dataset as ds
        from pyarrow import fs

        files, path = fs.FileSystem.from_uri(f"{self.path}/window_id={window.window_id}")
        if files.get_file_info(path).type == fs.FileType.NotFound:
            return
        t = ds.dataset(path, format="parquet", filesystem=files).to_table(
            columns=["response_id", "requested_at", "status_code", "body"],
        ).sort_by([("requested_at", "ascending"), ("response_id", "ascending")])
        for rid, status, body in zip(t["response_id"].to_pylist(), t["status_code"].to_pylist(),
                                     t["body"].to_pylist()):
            yield Reply(rid, status, body)


def record_replies(responses: DataFrame, path: str) -> ReplayTransport:
    """Write ``responses`` to ``path`` with a folder for each window, and return the transport that replays them.

    A window with very many replies is written by several tasks.
    """
    responses.select("window_id", "response_id", "requested_at", "status_code", "body").hint(
        "rebalance", "window_id").write.partitionBy("window_id").parquet(path)
    return ReplayTransport(path)


class HttpTransport:
    """GET requests to a feed endpoint, retried until one is accepted.

    The key is read from ``key_file`` on the executor for each request.
    """

    def __init__(self, url: str, key_file: str, attempts: int = 4, timeout: float = 60.0,
                 backoff: float = 2.0):
        self.url, self.key_file = url, key_file
        self.attempts, self.timeout, self.backoff = attempts, timeout, backoff

    def tries(self, window: Window) -> Iterator[Reply]:
        with open(self.key_file, encoding="utf-8") as fh:
            key = fh.read().strip()
        query = urllib.parse.urlencode({
            "action": ACTION, "from": window.date_from, "to": window.date_to,
            "league_id": window.league_id, "APIkey": key,
        })
        for attempt in range(self.attempts):
            try:
                with urllib.request.urlopen(f"{self.url}?{query}", timeout=self.timeout) as r:
                    reply = Reply(None, r.status, r.read().decode("utf-8", errors="replace"))
            except Exception as exc:  # the message may hold the URL, so only the type is kept
                reply = Reply(None, getattr(exc, "code", 0) or 0, type(exc).__name__)
            yield reply
            if accepted_records(reply) is not None:
                return
            time.sleep(self.backoff * (attempt + 1))


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def accepted_records(reply: Reply) -> list | None:
    """The records of an accepted try, None for a rejected one."""
    if reply.status != 200:
        return None
    try:
        value = json.loads(reply.body, parse_constant=_no_constant)
    except ValueError:
        return None
    return value if isinstance(value, list) else None


def _text(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


class WindowPartition(InputPartition):
    def __init__(self, window: Window):
        super().__init__(window.window_id)
        self.window = window


class FeedWindowReader(DataSourceReader):
    def __init__(self, plan_path: str, transport):
        self.plan_path, self.transport = plan_path, transport

    def partitions(self):
        import pyarrow.parquet as pq

        plan = pq.read_table(self.plan_path, columns=["window_id", "league_id", "date_from", "date_to"])
        rows = sorted(zip(*[plan[c].to_pylist() for c in plan.column_names]))
        return [WindowPartition(Window(*r)) for r in rows]

    def read(self, partition: WindowPartition):
        w = partition.window
        tried = accepted = 0
        for reply in self.transport.tries(w):
            tried += 1
            records = accepted_records(reply)
            if records is None:
                continue
            accepted += 1
            for i, rec in enumerate(records):
                get = rec.get if isinstance(rec, dict) else (lambda _k: None)
                yield (w.window_id, reply.response_id, i, _text(get("match_id")), _text(get("league_id")),
                       _text(get("match_date")), json.dumps(rec, ensure_ascii=False))
        if tried and not accepted:
            raise RuntimeError(f"window {w.window_id}: none of {tried} tries was accepted")


def source_class(transport) -> type[DataSource]:
    """A data source class bound to ``transport`` (kept out of the source's options)."""

    class FeedWindowSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return "feed_windows"

        def schema(self) -> str:
            return OUTPUT

        def reader(self, schema) -> DataSourceReader:
            return FeedWindowReader(self.options["plan"], transport)

    return FeedWindowSource


def fetch_feed(spark: SparkSession, plan_path: str, transport) -> DataFrame:
    """Records of every planned window, one partition per window.

    Columns: window_id, response_id, element_index, match_id, league_id,
    match_date (text as given) and ``record``, the whole record as nested
    columns of the declared shape (unknown keys stay in ``record_json``).
    """
    from pyspark import cloudpickle

    # Ship this module's code with the source, so executors need not have
    # the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    cls = source_class(transport)
    spark.dataSource.register(cls)
    raw = spark.read.format(cls.name()).option("plan", plan_path).load()
    rec = F.try_parse_json("record_json")
    return raw.withColumn("record", F.try_variant_get(rec, "$", S.schema.record_ddl()))
