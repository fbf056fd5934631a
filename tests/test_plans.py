"""Plan shape: no Python UDFs or Cartesian products; top-1 per key is limited before the shuffle."""

from matchlake.operators import models as M
from matchlake.operators import reports as R
from matchlake.operators.current import current_records, keep_lists
from tests.season import feed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_models_and_reports_stay_in_the_jvm(spark):
    cur = current_records(feed(spark))
    m = M.build_models(cur)
    plans = [_plan(df) for df in m.values()]
    plans.append(_plan(R.league_table(m["fact_matches"], m["dim_teams"], by=R.SEASON)))
    plans.append(_plan(R.top_scorers(m["fact_matches"], m["fact_match_goalscorers"], m["dim_players"],
                                     m["dim_teams"])))
    plans.append(_plan(R.league_table_as_of_round(m["fact_matches"], m["dim_teams"])))
    for p in plans:
        assert "PythonUDF" not in p and "BatchEvalPython" not in p and "ArrowEvalPython" not in p
        assert "CartesianProduct" not in p and "NestedLoopJoin" not in p


def test_current_record_is_limited_map_side(spark):
    cur = current_records(feed(spark))
    p = cur._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in p


def test_standings_read_no_player_or_event_lists(spark, data_dir):
    landed = spark.read.parquet(f"{data_dir}/sf0.001/match_feed.parquet")
    facts = M.fact_matches(current_records(keep_lists(landed, ["coach"])))
    scan = facts._jdf.queryExecution().sparkPlan().collectLeaves().apply(0).requiredSchema().catalogString()
    assert "coach" in scan
    assert not any(name in scan for name in ("goalscorer", "cards", "substitut", "starting_lineups"))
