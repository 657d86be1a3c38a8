"""Small hand-built cases with expected values worked out by hand from the job semantics."""

from datetime import datetime

import pytest

from basketry.operators import baskets as B
from basketry.operators import compare as C
from basketry.operators import recommend as R
from basketry.operators.mining import frequent_itemsets
from basketry.operators.rules import association_rules, min_confidence_filter
from basketry.operators.sessions import family_sessions
from basketry.operators.validate import parse_catalog, parse_rule_lines, parse_shop_log
from basketry.sources.tables import CATALOG_SCHEMA, RULE_LINES_SCHEMA, SHOP_LOG_SCHEMA

T0 = datetime(2026, 3, 2, 1, 0, 0)

# Made-up log and catalog rows: a repeated line, views, overlapping lists, two products of
# one family, an unknown product, a mixed session, and a family id that is a prefix of
# another (f-1 and f-12).
G1_LOG = [
    ("d-0", "u-1", "u-1_0", "p-1,p-2", "SALE"),
    ("d-0", "u-1", "u-1_0", "p-1,p-2", "SALE"),
    ("d-1", "u-1", "u-1_1", "p-3", "VIEW"),
    ("d-3", "u-1", "u-1_2", "p-2,p-3", "VIEW"),
    ("d-0", "u-2", "u-2_0", "p-1,p-4,p-9", "SALE"),
    ("d-0", "u-3", "u-3_0", "p-5", "VIEW"),
    ("d-0", "u-3", "u-3_0", "p-1", "SALE"),
    ("d-2", "u-4", "u-4_0", "p-9", "SALE"),
]
G1_CATALOG = [("p-1", "f-1", None), ("p-2", "f-2", None), ("p-3", "f-3", None), ("p-4", "f-1", None), ("p-5", " f-12", "extra")]


@pytest.fixture()
def g1(spark):
    log = spark.createDataFrame([r + (T0,) for r in G1_LOG], SHOP_LOG_SCHEMA)
    catalog = spark.createDataFrame(G1_CATALOG, CATALOG_SCHEMA)
    valid, quarantine = parse_shop_log(log)
    assert quarantine.count() == 0
    return valid, parse_catalog(catalog)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_g1_family_sessions(g1):
    valid, cat = g1
    got = _rows(family_sessions(valid, cat), "session_id", "day", "user_id", "items", "event_type")
    assert got == [
        ("u-1_0", "d-0", "u-1", ["f-1", "f-2"], "SALE"),
        ("u-1_1", "d-1", "u-1", ["f-3"], "VIEW"),
        ("u-1_2", "d-3", "u-1", ["f-2", "f-3"], "VIEW"),
        ("u-2_0", "d-0", "u-2", ["f-1"], "SALE"),
        ("u-3_0", "d-0", "u-3", ["f-1", "f-12"], "SALE"),
    ]
    repeats = {r.session_id: r.items for r in family_sessions(valid, cat, keep_repeats=True).collect()}
    assert repeats["u-2_0"] == ["f-1", "f-1"]


def test_g1_history_and_sale_only_sessions(g1):
    valid, cat = g1
    history = _rows(R.purchase_history(family_sessions(valid, cat)), "user_id", "items")
    assert history == [("u-1", ["f-1", "f-2"]), ("u-2", ["f-1"]), ("u-3", ["f-1", "f-12"])]
    sale_only = {r.user_id: r.items for r in R.purchase_history(family_sessions(valid, cat, event_type="SALE")).collect()}
    assert sale_only["u-3"] == ["f-1"]


def test_g1_user_baskets_keep_repeats(g1):
    valid, _ = g1
    got = _rows(B.user_product_baskets(valid), "user_id", "items")
    assert got == [("u-1", [1, 2, 2, 3, 3]), ("u-2", [1, 4, 9]), ("u-3", [1, 5]), ("u-4", [9])]


G2_BASKETS = [[1, 2, 3], [1, 2, 3], [1, 2], [1, 3], [2, 4], [2, 4]]


def _bags(spark, baskets, occurrence=False):
    df = spark.createDataFrame([(f"b{i}", b) for i, b in enumerate(baskets)], "basket_id string, items array<bigint>")
    return B.occurrence_bags(df) if occurrence else B.presence_bags(df)


def _itemsets(df):
    return {tuple(r.itemset): r.support for r in df.collect()}


def test_g2_decay_and_pruning(spark):
    got = _itemsets(frequent_itemsets(_bags(spark, G2_BASKETS), 3, 3, support_step=1))
    assert got == {(1,): 4, (2,): 5, (3,): 3, (1, 2): 3, (1, 3): 3, (2, 3): 2, (1, 2, 3): 2}
    strict = _itemsets(frequent_itemsets(_bags(spark, G2_BASKETS), 3, 3, support_step=0))
    assert strict == {(1,): 4, (2,): 5, (3,): 3, (1, 2): 3, (1, 3): 3}


def test_g2_rules_and_confidence(spark):
    rules = association_rules(frequent_itemsets(_bags(spark, G2_BASKETS), 3, 3, support_step=1))
    got = {(tuple(r.antecedent), tuple(r.itemset)): round(r.confidence, 2) for r in rules.collect()}
    assert got == {
        ((1,), (1, 2)): 75.0, ((2,), (1, 2)): 60.0, ((1,), (1, 3)): 75.0, ((3,), (1, 3)): 100.0,
        ((2,), (2, 3)): 40.0, ((3,), (2, 3)): 66.67, ((1, 2), (1, 2, 3)): 66.67, ((1, 3), (1, 2, 3)): 66.67,
        ((2, 3), (1, 2, 3)): 100.0,
    }


def test_g3_occurrence_counting_and_containment_pairing(spark):
    itemsets = frequent_itemsets(_bags(spark, [[1, 2, 2], [1, 2, 3]], occurrence=True), 1, 3)
    assert _itemsets(itemsets) == {
        (1,): 2, (2,): 3, (3,): 1, (1, 2): 3, (1, 3): 1, (2, 2): 1, (2, 3): 1, (1, 2, 2): 1, (1, 2, 3): 1
    }
    rules = association_rules(itemsets, pairing="containment")
    got = {(tuple(r.antecedent), tuple(r.itemset)): round(r.confidence, 2) for r in rules.collect()}
    assert len(got) == 13
    assert got[((1,), (1, 2))] == 150.0
    assert got[((2, 2), (1, 2, 3))] == 100.0
    assert got[((2,), (2, 2))] == 33.33


def test_g4_recommendations(spark):
    rules = association_rules(frequent_itemsets(_bags(spark, G2_BASKETS), 3, 3, support_step=1))
    labelled = R.labelled_rules(rules, "f-")
    history = spark.createDataFrame(
        [("u-1", ["f-1"]), ("u-2", ["f-2", "f-3"]), ("u-3", ["f-4"]), ("u-4", ["f-1", "f-2", "f-3"])],
        "user_id string, items array<string>",
    )
    matches = R.match_rules(history, labelled)
    counts = {r.user_id: r["count"] for r in matches.groupBy("user_id").count().collect()}
    assert counts == {"u-1": 2, "u-2": 5, "u-4": 9}
    recs = dict(_rows(R.collapse_matches(matches), "user_id", "items"))
    assert recs == {"u-1": ["f-1", "f-2", "f-3"], "u-2": ["f-1", "f-2", "f-3"], "u-4": ["f-1", "f-2", "f-3"]}
    new = dict(_rows(R.recommend(history, labelled, exclude_purchased=True), "user_id", "items"))
    assert new == {"u-1": ["f-2", "f-3"], "u-2": ["f-1"], "u-4": []}
    strong = R.labelled_rules(min_confidence_filter(rules, 80), "f-")
    assert dict(_rows(R.match_rules(history, strong).groupBy("user_id").count(), "user_id", "count")) == {"u-2": 2, "u-4": 2}
    bare = spark.createDataFrame([("u-5", ["1", "2"])], "user_id string, items array<string>")
    assert R.match_rules(bare, labelled).count() == 0
    assert R.match_rules(bare, R.labelled_rules(rules, "")).count() > 0


def _rule_set(spark, rows):
    return spark.createDataFrame(rows, "antecedent array<bigint>, itemset array<bigint>, confidence double")


def test_g5_confidence_drift(spark):
    a = _rule_set(spark, [([1], [1, 2], 75.0), ([2], [1, 2], 60.0), ([3], [1, 3], 100.0)])
    b = _rule_set(spark, [([1], [1, 2], 70.0), ([2], [1, 2], 62.5), ([4], [2, 4], 50.0)])
    assert [tuple(r) for r in C.confidence_drift(a, b).collect()] == [(7.5, 2)]
    assert [tuple(r) for r in C.confidence_drift(a, a).collect()] == [(0.0, 3)]
    c = _rule_set(spark, [([9], [8, 9], 10.0)])
    assert C.confidence_drift(a, c).count() == 0
    diff = {(tuple(r.antecedent), tuple(r.itemset)): r.status for r in C.rule_set_diff(a, b).collect()}
    assert diff[((3,), (1, 3))] == "only_a" and diff[((4,), (2, 4))] == "only_b" and diff[((1,), (1, 2))] == "both"


def test_g6_edge_cases(spark):
    assert _itemsets(frequent_itemsets(_bags(spark, [[10, 2], [2, 10]]), 2, 2))[(2, 10)] == 2
    empty = spark.createDataFrame([("a", []), ("b", None), ("c", [1])], "basket_id string, items array<bigint>")
    assert B.basket_subsets(empty, 2).count() == 0
    assert association_rules(frequent_itemsets(_bags(spark, G2_BASKETS), 3, 1)).count() == 0
    none = association_rules(frequent_itemsets(_bags(spark, G2_BASKETS), 100, 3))
    assert none.count() == 0 and none.columns == ["k", "antecedent", "itemset", "confidence"]
    lines = spark.createDataFrame(
        [("full_run", 2, "[6, 2]", "[6,4, 2]", "66.66666666666666"), ("full_run", 2, "[1]", "[1, 2]", "NaN")], RULE_LINES_SCHEMA
    )
    valid, quarantine = parse_rule_lines(lines)
    assert valid.count() == 0 and quarantine.count() == 2
    ok = spark.createDataFrame([("full_run", 3, "[6, 2]", "[6,4, 2]", "66.66666666666666")], RULE_LINES_SCHEMA)
    row = parse_rule_lines(ok)[0].first()
    assert (row.antecedent, row.itemset, row.confidence) == ([2, 6], [2, 4, 6], 66.66666666666666)
    log = spark.createDataFrame([("d-0", "u-1", "u-1_0", "p-1,p-2,", "SALE", T0)], SHOP_LOG_SCHEMA)
    assert parse_shop_log(log)[0].first().items == ["p-1", "p-2"]


def test_invalid_log_rows_are_quarantined_with_their_columns(spark):
    # Made-up malformed rows: null session, upper-case prefix, padded and unknown types.
    rows = [
        ("d-0", "u-1", None, "p-1", "SALE", T0),
        ("d-0", "u-1", "u-1_0", "P-1", "SALE", T0),
        ("d-0", "u-1", "u-1_0", "p-1", "SALE ", T0),
        ("d-0", "u-1", "u-1_0", "p-1", "RETURN", T0),
        ("d-0", "u-1", "u-1_0", None, "VIEW", T0),
        ("d-0", "u-1", "u-1_0", "", "VIEW", T0),
        ("d-0", "u-1", "u-1_0", "p-1, p-2,,", "view", T0),
    ]
    log = spark.createDataFrame(rows, SHOP_LOG_SCHEMA)
    valid, quarantine = parse_shop_log(log)
    assert valid.count() == 1 and valid.first().items == []
    assert quarantine.count() == 6 and quarantine.columns == log.columns
