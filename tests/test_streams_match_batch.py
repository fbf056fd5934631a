"""Each streaming job ends equal to the batch job it keeps current, on the sf0.01 tables."""

from matchlake.plans import landed, warehouse
from matchlake.streaming import feed_streams as FS


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_state_equals_latest_snapshot(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    assert _bag(FS.streaming_match_state(spark, root)) == _bag(landed.latest_match_snapshot(spark, root).drop("row_count"))


def test_stream_reports_equal_batch_reports(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    assert _bag(FS.streaming_league_table(spark, root)) == _bag(warehouse.league_table_complete_by_season(spark, root))
    assert _bag(FS.streaming_referee_cards(spark, root)) == _bag(warehouse.referee_cards(spark, root))


def test_streamed_reports_follow_a_late_rename_across_seasons(spark, scratch):
    import datetime as dt

    from matchlake.operators import models as M
    from matchlake.operators import reports as R
    from matchlake.operators.current import current_records
    from tests.season import feed, records

    current = records(received=dt.datetime(2023, 6, 1))
    # An older season's record lands later and gives team 1 an earlier name.
    old_matches = [("90", "2021-09-01", "1", "Finished", 1, "Alder Town", 4, "Dune", "1", "0", "Ames")]
    late = records(matches=old_matches, goals=[], cards=[], lineups=[], league_year="2021/2022",
                   received=dt.datetime(2023, 7, 1))
    src = f"{scratch}/src"
    feed(spark, current).coalesce(1).write.parquet(f"{src}/match_feed.parquet")
    feed(spark, late).coalesce(1).write.mode("append").parquet(f"{src}/match_feed.parquet")
    got = FS.streaming_league_table(spark, src, max_files=1)
    cur = current_records(feed(spark, current + late))
    want = R.league_table(M.fact_matches(cur), M.dim_teams(cur), by=R.SEASON, complete=True)
    assert _bag(got) == _bag(want)
    assert "Alder Town" in {r.team_name for r in got.where("league_year = '2022/2023'").collect()}
    cards = FS.streaming_referee_cards(spark, src, max_files=1)
    assert _bag(cards) == _bag(R.referee_cards(M.fact_matches(cur), M.fact_match_cards(cur)))
