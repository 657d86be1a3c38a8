"""Jobs over a made-up shop small enough to work out every result by hand."""

from datetime import datetime, timedelta

import pytest

from basketry.operators import recommend as R
from basketry.plans import  mine, recommend
from basketry.sources.tables import CATALOG_SCHEMA, SHOP_LOG_SCHEMA

# Made-up log lines: day, user, session, products, type.  Product p-N is of family f-N.
LOG = [
    (0, "u-1", "u-1_0", "p-1,p-2", "SALE"),
    (1, "u-2", "u-2_0", "p-1,p-2", "SALE"),
    (2, "u-3", "u-3_0", "p-1", "SALE"),
    (3, "u-4", "u-4_0", "p-1,p-3", "VIEW"),
    (7, "u-1", "u-1_1", "p-1,p-2", "SALE"),
    (8, "u-3", "u-3_1", "p-2", "SALE"),
    (9, "u-2", "u-2_1", "p-3", "SALE"),
]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    start = datetime(2026, 3, 2, 12)
    log = [(f"d-{day}", *line, start + timedelta(days=day)) for day, *line in LOG]
    spark.createDataFrame(log, SHOP_LOG_SCHEMA).write.parquet(f"{folder}/shop_log.parquet")
    catalog = [(f"p-{n}", f"f-{n}", None) for n in (1, 2, 3)]
    spark.createDataFrame(catalog, CATALOG_SCHEMA).write.parquet(f"{folder}/catalog.parquet")
    return folder


def _rules(df):
    return {(tuple(r.antecedent), tuple(r.itemset)): round(r.confidence, 2) for r in df.collect()}


ALL_RULES = {((1,), (1, 2)): 60.0, ((2,), (1, 2)): 75.0, ((1,), (1, 3)): 20.0, ((3,), (1, 3)): 50.0}


def test_itemsets_of_any_size(spark, shop):
    got = {tuple(r.itemset): r.support for r in mine.frequent_itemsets_unbounded(spark, shop, min_support=2).collect()}
    assert got == {(1,): 5, (2,): 4, (3,): 2, (1, 2): 3}


def test_later_purchases_of_recommended_families(spark, shop):
    """u-1 and u-2 are offered f-3, u-3 f-2 and f-3; u-2 and u-3 then buy one of them."""
    row = recommend.holdout_hit_rate(spark, shop, cut_day=7, min_support=1).first()
    assert (row.users, row.hits, round(row.hit_rate, 4)) == (3, 2, 0.6667)


def test_product_recommendations(spark, shop):
    offered = recommend.recommend_products(spark, shop, min_support=2).collect()
    assert {r.user_id: r["items"] for r in offered} == {u: ["1", "2", "3"] for u in ("u-1", "u-2", "u-3")}
    new = recommend.recommend_products(spark, shop, min_support=2, exclude_purchased=True).collect()
    assert {r.user_id: r["items"] for r in new} == {"u-1": ["3"], "u-2": [], "u-3": ["3"]}


def test_rules_after_each_day(spark, shop, out_dir):
    assert _rules(mine.incremental_family_rules(spark, shop, min_support=1, out_dir=out_dir)) == ALL_RULES
    days = spark.read.parquet(f"{out_dir}/incremental_family_rules/rules")
    assert _rules(days.where("batch = 1")) == {((1,), (1, 2)): 100.0, ((2,), (1, 2)): 100.0}
    assert mine.incremental_family_rules(spark, shop, min_support=100).count() == 0


def test_purchase_rows_are_not_sent_whole_to_every_task(spark, tmp_path):
    # Made-up histories and rules.
    spark.createDataFrame([("u-1", ["f-1", "f-2"]), ("u-2", ["f-1"])], "user_id string, items array<string>").write.parquet(f"{tmp_path}/history")
    rules = spark.createDataFrame([(["f-1", "f-2"], ["f-1", "f-2", "f-3"], 50.0), (["f-1"], ["f-1", "f-4"], 20.0)],
                                  "antecedent array<string>, itemset array<string>, confidence double")
    ranked = R.ranked_recommendations(spark.read.parquet(f"{tmp_path}/history"), rules, 10)
    joins = [line for line in ranked._jdf.queryExecution().sparkPlan().toString().splitlines() if "LeftAnti" in line or "LeftSemi" in line]
    assert len(joins) == 2 and all("SortMergeJoin" in line for line in joins)
    assert sorted(map(tuple, ranked.collect())) == [("u-1", 1, "f-3", 50.0), ("u-1", 2, "f-4", 20.0), ("u-2", 1, "f-4", 20.0)]
