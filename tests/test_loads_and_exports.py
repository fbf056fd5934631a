"""Staging loads, the upsert, CSV export round trips and streaming restarts."""

import datetime as dt


from matchlake import schema
from matchlake.operators import normalize as N
from matchlake.plans import refresh
from tests.season import feed, records


def test_csv_round_trip_keeps_quotes_commas_and_spaces(spark, scratch):
    rows = [("A \"B\", C", 3), ("  padded  ", 2), (None, 1), ("two\nlines", 0)]  # made-up referee names
    df = spark.createDataFrame(rows, "referee string, count bigint")
    path = f"{scratch}/referee_cards"
    refresh.write_report(df, path)
    back = refresh.read_report(spark, path, df.schema).collect()
    assert [tuple(r) for r in back] == rows
    text = spark.read.text(path).collect()
    assert any('"A ""B"", C"' in r.value for r in text)


def test_list_sizes_match_exploded_rows(spark):
    f = feed(spark)
    sizes = {r.table_name: r.row_count for r in N.list_sizes(f).collect()}
    children = N.explode_children(f)
    assert sizes == {n: df.count() for n, df in children.items()}
    assert set(children) == set(schema.CHILD_TABLES)


def test_streaming_state_survives_restart_and_any_split(spark, scratch):
    from matchlake.streaming import feed_streams as FS

    early = records(received=dt.datetime(2023, 1, 1))
    late = records(received=dt.datetime(2023, 5, 1))
    late[2]["match_status"] = "Awarded"
    src = f"{scratch}/src"
    # The later records land first; the earlier ones arrive after a restart.
    feed(spark, late).write.parquet(f"{src}/match_feed.parquet")
    folder = f"{scratch}/stream"
    FS.maintain_current(spark, src, folder, max_files=1)
    feed(spark, early).write.mode("append").parquet(f"{src}/match_feed.parquet")
    state = FS.maintain_current(spark, src, folder, max_files=1)
    got = {r.match_id: (r.received_at, r.match_status) for r in state.collect()}
    assert len(got) == 6
    assert got["103"] == (dt.datetime(2023, 5, 1), "Awarded")


def test_json_files_read_as_records(spark, scratch):
    import json as _json

    from matchlake.sources.responses import read_feed_files, typed_records

    recs = [{k: v for k, v in r.items() if k not in ("batch_id", "received_at")} for r in records()]
    p = f"{scratch}/landed"
    spark.createDataFrame([(_json.dumps(recs[:4]),), (_json.dumps(recs[4:]),)], "value string") \
        .repartition(2).write.text(p)
    got = typed_records(read_feed_files(spark, p), ["file", "element_index"])
    assert sorted(r.match_id for r in got.collect()) == ["101", "102", "103", "104", "105", "106"]
