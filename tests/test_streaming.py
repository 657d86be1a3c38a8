"""Batch-by-batch maintenance equals a full rebuild, and replays change nothing."""

import uuid
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from basketry.operators import recommend as R
from basketry.operators.sessions import family_sessions
from basketry.operators.validate import parse_shop_log
from basketry.plans.common import catalog_pairs
from basketry.plans.reports import render_rule_lines
from basketry.runtime import shared_dir
from basketry.sources.tables import SHOP_LOG_SCHEMA, read_shop_log
from basketry.streaming.maintain import LogMaintainer, support_added
from basketry.streaming.state import STATE_SCHEMA, VersionedTable, merge_states
from oracle import rows_of

CUTS = [datetime(2026, 4, 1, tzinfo=timezone.utc), datetime(2026, 6, 1, tzinfo=timezone.utc)]


def _sorted(df):
    return sorted(rows_of(df), key=repr)


def test_batches_merge_to_the_full_build(spark, small_dir):
    log = read_shop_log(spark, small_dir)
    cat = catalog_pairs(spark, small_dir)
    root = f"{shared_dir(spark)}/tests-{uuid.uuid4().hex[:8]}"
    m = LogMaintainer(spark, root, cat, tables=("history", "support"))
    t = F.col("arrived_at")
    batches = [log.where(t < F.lit(CUTS[0])), log.where((t >= F.lit(CUTS[0])) & (t < F.lit(CUTS[1]))), log.where(t >= F.lit(CUTS[1]))]
    for i, batch in enumerate(batches):
        m.apply(batch, i)
    full = family_sessions(parse_shop_log(log)[0], cat)
    assert _sorted(m.sessions()) == _sorted(full.select(*m.sessions().columns))
    assert _sorted(m.table("history")) == _sorted(R.purchase_history(full))

    before = _sorted(m.sessions())
    m.apply(batches[1], 1)  # a replayed batch id is skipped
    m.apply(batches[1], 3)  # the same rows again under a new id merge to the same state
    assert _sorted(m.sessions()) == before
    assert _sorted(m.table("history")) == _sorted(R.purchase_history(full))

    resumed = LogMaintainer(spark, root, cat, tables=("history", "support"))
    assert resumed.state.done(3) and _sorted(resumed.sessions()) == before


@pytest.mark.parametrize(("step", "restarted_as"), [(3, "first"), (4, "second"), (5, "second")])
def test_a_stop_between_two_tables_counts_nothing_twice(spark, monkeypatch, step, restarted_as):
    # Made-up log lines and catalog.
    row = lambda day, user, session, products, kind: (f"d-{day}", user, session, products, kind, datetime(2026, 3, 2 + day, 12))
    batches = [[row(0, "u-1", "u-1_0", "p-1,p-2", "SALE")], [row(1, "u-1", "u-1_0", "p-3", "SALE"), row(1, "u-2", "u-2_0", "p-1", "SALE")]]
    batches = [spark.createDataFrame(b, SHOP_LOG_SCHEMA) for b in batches]
    cat = spark.createDataFrame([(f"p-{n}", f"f-{n}") for n in (1, 2, 3)], "product_id string, family_id string")
    tables = ("history", "support")
    purchases = {("u-1", "f-1", 1), ("u-1", "f-2", 1), ("u-1", "f-3", 1), ("u-2", "f-1", 1)}
    root = f"{shared_dir(spark)}/tests-{uuid.uuid4().hex[:8]}"
    LogMaintainer(spark, root, cat, tables).apply(batches[0], 0, "first")
    calls = iter(range(1, 100))

    def stopping(work):
        def run(*args, **kwargs):
            if next(calls) == step:
                raise RuntimeError("stopped")
            return work(*args, **kwargs)

        return run

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "stage", stopping(VersionedTable.stage))
        patch.setattr(VersionedTable, "publish", stopping(VersionedTable.publish))
        with pytest.raises(RuntimeError, match="stopped"):
            LogMaintainer(spark, root, cat, tables).apply(batches[1], 1, "first")
    m = LogMaintainer(spark, root, cat, tables)
    for i, batch in enumerate(batches):
        m.apply(batch, i, restarted_as)
    assert {tuple(r) for r in m.table("purchases").collect()} == purchases
    support = {tuple(r.itemset): r.sessions for r in m.table("support").collect()}
    assert support == {("f-1",): 2, ("f-2",): 1, ("f-3",): 1, ("f-1", "f-2"): 1, ("f-1", "f-3"): 1, ("f-2", "f-3"): 1}


def test_stored_sessions_are_joined_not_collected_again(spark):
    # Made-up states.
    stored = spark.createDataFrame([("s-1", ("d-1", "u-1", "VIEW"), ["f-1", "f-3"], None, True), ("s-2", ("d-0", "u-2", "SALE"), ["f-1"], None, True)], STATE_SCHEMA)
    partials = spark.createDataFrame([("s-1", ("d-0", "u-1", "SALE"), ["f-2", "f-3"], None, None), ("s-3", ("d-2", "u-3", "VIEW"), ["f-4"], None, None)], STATE_SCHEMA)
    merged = merge_states(stored, partials.select("session_id", "least", "items"))
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "Generate" not in plan
    rows = {r.session_id: (tuple(r.least), r["items"], r.before and (tuple(r.before.least), r.before["items"]), r.touched) for r in merged.collect()}
    assert rows == {
        "s-1": (("d-0", "u-1", "SALE"), ["f-1", "f-2", "f-3"], (("d-1", "u-1", "VIEW"), ["f-1", "f-3"]), True),
        "s-2": (("d-0", "u-2", "SALE"), ["f-1"], None, False),
        "s-3": (("d-2", "u-3", "VIEW"), ["f-4"], None, True),
    }


def test_a_batch_writes_changed_rows_only(spark, monkeypatch):
    monkeypatch.setattr("basketry.streaming.state.WHOLE_EVERY", 2)
    # Made-up log lines: each later batch adds to one of 20 sessions; the last makes user u-0's only session u-00's.
    row = lambda day, user, n, product, kind="SALE": (f"d-{day}", user, f"s-{n}", f"p-{product}", kind, datetime(2026, 3, 2 + day, 12))
    batches = [[row(5, f"u-{n}", n, 1) for n in range(20)], [row(6, "u-1", 1, 2)], [row(4, "u-2", 2, 3, "VIEW")], [row(7, "u-1", 1, 3)], [row(4, "u-00", 0, 2)]]
    cat = spark.createDataFrame([(f"p-{n}", f"f-{n}") for n in (1, 2, 3)], "product_id string, family_id string")
    root = f"{shared_dir(spark)}/tests-{uuid.uuid4().hex[:8]}"
    m = LogMaintainer(spark, root, cat, ("history", "support"))
    for i, batch in enumerate(batches):
        m.apply(spark.createDataFrame(batch, SHOP_LOG_SCHEMA), i)
        assert spark.read.parquet(f"{root}/session_state/v={i}").count() == len(batch)
        full = family_sessions(parse_shop_log(spark.createDataFrame(sum(batches[: i + 1], []), SHOP_LOG_SCHEMA))[0], cat)
        assert _sorted(m.sessions()) == _sorted(full.select(*m.sessions().columns))
        assert _sorted(m.table("history")) == _sorted(R.purchase_history(full))
    support = {tuple(r.itemset): r.sessions for r in m.table("support").collect()}
    assert support == {("f-1",): 20, ("f-2",): 2, ("f-3",): 2, ("f-1", "f-2"): 2, ("f-1", "f-3"): 2, ("f-2", "f-3"): 1}


def test_support_counts_only_what_is_new_to_a_session(spark):
    # Made-up states: s-1 gains f-0 and f-3, s-2 gains nothing, s-3 is new.
    state = lambda session, had, items: (session, ("d-0", "u-1", "SALE"), items, had and (("d-0", "u-1", "SALE"), had), True)
    states = spark.createDataFrame([state("s-1", ["f-1", "f-2"], ["f-0", "f-1", "f-2", "f-3"]), state("s-2", ["f-1", "f-2"], ["f-1", "f-2"]),
                                    state("s-3", None, ["f-0", "f-1"])], STATE_SCHEMA)
    assert {tuple(r.itemset): r.sessions for r in support_added(states).collect()} == {
        ("f-0",): 2, ("f-1",): 1, ("f-3",): 1, ("f-0", "f-1"): 2, ("f-0", "f-2"): 1, ("f-0", "f-3"): 1, ("f-1", "f-3"): 1, ("f-2", "f-3"): 1}


def test_a_new_source_counts_its_batches_anew(spark):
    table = VersionedTable(spark, f"{shared_dir(spark)}/tests-{uuid.uuid4().hex[:8]}", "n bigint")
    table.commit(spark.range(3).toDF("n"), 5, "first")
    assert table.done(5, "first") and not table.done(0, "second")


def test_an_unreadable_commit_log_is_no_empty_table(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), "n bigint").commit(spark.range(3).toDF("n"), 0)
    for part in (tmp_path / "_commits").glob("part-*"):
        part.write_bytes(b"made up for the test: not Parquet")
    with pytest.raises(Exception, match="(?i)parquet|checksum"):
        VersionedTable(spark, str(tmp_path), "n bigint").current()


def test_rule_lines_without_rules_are_an_empty_table(spark, small_dir, tmp_path):
    assert render_rule_lines(spark, small_dir, min_support=10**9, out_dir=str(tmp_path)).count() == 0
