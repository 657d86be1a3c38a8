"""Changed rules, strong pairs, rolling summaries and rules from a sample, against plain versions."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from basketry.operators import affinity
from basketry.operators.bundles import bundles, mutual_links
from basketry.operators.mining import negative_border
from basketry.plans import mine, recommend, release
from basketry.runtime import Scratch


def rules_of(spark, shares):
    """Made-up rules: both antecedents are in 1,000 sessions; shares are those with the whole itemset."""
    rows = [([i], [i, i + 1000], 1000, round(1000 * p), 1000, round(1000 * q)) for i, (p, q) in enumerate(shares)]
    return spark.createDataFrame(rows, "antecedent array<long>, itemset array<long>, a1 long, i1 long, a2 long, i2 long")


def test_the_border_holds_the_smallest_missing_sets(spark):
    sets = [(1,), (2,), (3,), (4,), (1, 2), (1, 3), (2, 3), (2, 4)]
    given = spark.createDataFrame([(len(s), list(s)) for s in sets], "k int, itemset array<long>")
    items = spark.range(1, 6).toDF("v")
    assert {tuple(r.itemset) for r in negative_border(given, items, 3).collect()} == {(5,), (1, 4), (3, 4), (1, 2, 3)}


def test_strong_pairs_match_a_count_of_all(spark):
    rng = random.Random(3)
    bought = {u: {int(80 * rng.random() ** 2) for _ in range(8)} for u in range(300)} | {1000: set(range(100))}
    buyers = spark.createDataFrame([(f"p-{p}", f"u-{u}") for u, ps in bought.items() for p in ps], "product string, user_id string")
    size = Counter(p for ps in bought.values() for p in ps)
    common = Counter(c for ps in bought.values() for c in combinations(sorted(ps, key=lambda p: f"p-{p}"), 2))
    share = {c: n / (size[c[0]] + size[c[1]] - n) for c, n in common.items()}
    expected = {(f"p-{a}", f"p-{b}"): (n, share[a, b]) for (a, b), n in common.items() if n >= 3 and share[a, b] >= 0.15}
    got = {(r.product_a, r.product_b): (r.common_buyers, r.similarity) for r in affinity.strong_pairs(buyers, 0.15, 3, Scratch(spark, "tests"), wide_user=50).collect()}
    assert all(expected[pair] == pytest.approx(values) for pair, values in got.items())
    assert len(got) >= 0.95 * len(expected) > 10


def test_pairs_that_share_wide_users_alone_are_found(spark):
    # Made-up purchases: four users buy more than the limit of ten products; p-1 and p-2 have no other common buyer.
    bought = {f"w-{i}": {1, 2, *range(10 * i + 100, 10 * i + 120)} for i in range(4)} | {"u-1": {1, 3}, "u-2": {2, 4}}
    buyers = spark.createDataFrame([(f"p-{p}", u) for u, ps in bought.items() for p in ps], "product string, user_id string")
    got = affinity.strong_pairs(buyers, 0.5, 3, Scratch(spark, "tests"), wide_user=10).collect()
    assert [tuple(r) for r in got] == [("p-1", "p-2", 4, pytest.approx(4 / 6))]


def test_a_release_splits_old_and_new_recommendations(spark, small_dir, out_dir):
    rows = release.release_new_rules(spark, small_dir, out_dir=out_dir).collect()
    old = {r.user_id: r["items"] for r in recommend.recommend_from_rules(spark, small_dir).collect()}
    new = {r.user_id: r["items"] for r in spark.read.parquet(f"{out_dir}/release_new_rules/recommendations").collect()}
    assert {r.user_id for r in rows} == old.keys() | new.keys()
    for r in rows:
        assert sorted(r.kept + r.added) == sorted(new.get(r.user_id, [])) and sorted(r.kept + r.removed) == sorted(old.get(r.user_id, []))
    rounded = lambda df: sorted(map(repr, df.select("antecedent", "itemset", F.round("confidence", 6)).collect()))
    assert rounded(spark.read.parquet(f"{out_dir}/release_new_rules/rules")) == rounded(mine.mine_family_rules(spark, small_dir))


def test_bundles_are_what_links_reach(spark):
    rng = random.Random(6)
    pairs = {tuple(sorted(rng.sample(range(60), 2))) for _ in range(35)} | {(i, i + 1) for i in range(100, 140)}
    one_way = {(200, 201), (100, 200)}
    rules = [(2, [x], list(p), 40.0) for p in pairs for x in p] + [(2, [x], list(p), 40.0 if x == p[0] else 20.0) for p in one_way for x in p]
    links = mutual_links(spark.createDataFrame(rules, "k int, antecedent array<long>, itemset array<long>, confidence double"), 30.0)
    least = {x: x for p in pairs for x in p}
    for _ in least:
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
    sizes = Counter(least.values())
    assert {tuple(r) for r in bundles(links, Scratch(spark, "tests")).collect()} == {(f, b, sizes[b]) for f, b in least.items()}
    assert bundles(links.limit(0), Scratch(spark, "tests")).count() == 0
