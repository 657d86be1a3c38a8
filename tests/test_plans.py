"""Plan shape: no nested-loop or cartesian joins and no Python evaluation in the jobs."""

import pytest

from basketry.operators import recommend as R
from basketry.plans import mine, recommend, reports
from basketry.plans.common import JobContext, catalog_pairs, sessions_table, valid_log, valid_rules
from basketry.operators.sessions import family_sessions

BAD = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _check(df):
    text = _plan(df)
    for bad in BAD:
        assert bad not in text, bad
    return text


def test_session_build_plan(spark, small_dir):
    text = _check(family_sessions(valid_log(spark, small_dir), catalog_pairs(spark, small_dir)))
    assert "BroadcastHashJoin" in text
    assert text.count("Exchange hashpartitioning") <= 3


def test_the_session_build_shuffles_no_product_text(spark, small_dir):
    text = _plan(family_sessions(valid_log(spark, small_dir), catalog_pairs(spark, small_dir)))
    assert text.count("Exchange hashpartitioning") == 2  # the catalog's own, and one by session
    assert "Exchange hashpartitioning(session_id" in text and "digest" not in text


def test_match_plan_is_an_equi_join(spark, small_dir):
    ctx = JobContext(spark, "plan-check")
    history = R.purchase_history(sessions_table(spark, small_dir, ctx, write=False))
    rules = R.labelled_rules(valid_rules(spark, small_dir, "full_run"))
    _check(R.match_rules(history, rules))


@pytest.mark.parametrize("job", [mine.mine_family_rules, mine.family_rules_reference_mode, recommend.recommend_from_rules])
def test_job_plans(spark, small_dir, job):
    _check(job(spark, small_dir))


def test_scan_prunes_columns(spark, small_dir):
    text = _plan(mine.dedupe_shop_log(spark, small_dir))
    assert "ReadSchema: struct<day:string,user_id:string,session_id:string,products:string,event_type:string,arrived_at" in text


def test_activity_reports_shuffle_small_rows(spark, small_dir):
    plan = lambda report: report(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan(reports.daily_family_activity).splitlines() if "hashpartitioning" in line]
    assert shuffles and not any("products#" in line for line in shuffles)
    assert "Expand" not in plan(reports.family_user_reach)
