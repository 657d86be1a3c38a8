"""The miner against brute force on random baskets, and against Spark's FPGrowth."""

import itertools
import random
from collections import Counter
from math import comb

import pytest
from pyspark.ml.fpm import FPGrowth

from basketry.operators import baskets as B
from basketry.operators.mining import frequent_itemsets
from basketry.operators.rules import association_rules


def _random_baskets(seed, n=60, items=8, longest=6, repeats=False):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        size = rng.randint(0, longest)
        if repeats:
            out.append(sorted(rng.randint(1, items) for _ in range(size)))
        else:
            out.append(sorted(rng.sample(range(1, items + 1), min(size, items))))
    # Odd rows: an empty basket and one long basket.
    out.append([])
    out.append(list(range(1, items + 1)) * (2 if repeats else 1))
    return out


def brute_presence(baskets, s, m, step):
    kept = {}
    for k in range(1, m + 1):
        counts = Counter()
        for b in baskets:
            for c in itertools.combinations(sorted(set(b)), k):
                counts[c] += 1
        th = s - step * (k // 2)
        for c, n in counts.items():
            if n >= th and (k == 1 or all(c[:i] + c[i + 1:] in kept for i in range(k))):
                kept[c] = n
    return kept


def brute_occurrence(baskets, s, m, step):
    kept = {}
    for k in range(1, m + 1):
        counts = Counter()
        for b in baskets:
            for c in itertools.combinations(sorted(b), k):
                counts[c] += 1
        th = s - step * (k // 2)
        for c, n in counts.items():
            subs = {c[:i] + c[i + 1:] for i in range(k)}
            if n >= th and (k == 1 or all(x in kept for x in subs)):
                kept[c] = n
    return kept


def _frame(spark, baskets):
    return spark.createDataFrame([(f"b{i}", b) for i, b in enumerate(baskets)], "basket_id string, items array<bigint>")


@pytest.mark.parametrize("seed,s,m,step", [(1, 6, 3, 0), (2, 8, 4, 1), (3, 3, 3, 2), (4, 12, 2, 0)])
def test_presence_matches_brute_force(spark, seed, s, m, step):
    baskets = _random_baskets(seed)
    got = {tuple(r.itemset): r.support for r in frequent_itemsets(B.presence_bags(_frame(spark, baskets)), s, m, step).collect()}
    assert got == brute_presence(baskets, s, m, step)


@pytest.mark.parametrize("seed,s,m,step", [(5, 4, 3, 0), (6, 6, 3, 1)])
def test_occurrence_matches_brute_force(spark, seed, s, m, step):
    baskets = _random_baskets(seed, repeats=True)
    bags = B.occurrence_bags(_frame(spark, baskets))
    got = {tuple(r.itemset): r.support for r in frequent_itemsets(bags, s, m, step).collect()}
    assert got == brute_occurrence(baskets, s, m, step)


def test_supports_sum_to_subset_counts(spark):
    baskets = _random_baskets(7)
    got = frequent_itemsets(B.presence_bags(_frame(spark, baskets)), 1, 2).where("k = 2")
    assert sum(r.support for r in got.collect()) == sum(comb(len(set(b)), 2) for b in baskets)


def test_result_ignores_partitioning(spark):
    baskets = _random_baskets(8)
    one = frequent_itemsets(B.presence_bags(_frame(spark, baskets).repartition(1)), 5, 3)
    many = frequent_itemsets(B.presence_bags(_frame(spark, baskets).repartition(7)), 5, 3)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_rules_laws(spark):
    baskets = _random_baskets(9)
    itemsets = frequent_itemsets(B.presence_bags(_frame(spark, baskets)), 5, 3)
    kept = {tuple(r.itemset) for r in itemsets.collect()}
    for r in association_rules(itemsets).collect():
        assert 0 < r.confidence <= 100
        assert tuple(r.antecedent) in kept and set(r.antecedent) < set(r.itemset)


def test_agrees_with_fpgrowth_at_constant_support(spark):
    baskets = [b for b in _random_baskets(10, n=80) if b]
    n, s = len(baskets), 7
    fp = FPGrowth(itemsCol="items", minSupport=(s - 0.5) / n, minConfidence=0.0)
    model = fp.fit(spark.createDataFrame([(b,) for b in baskets], "items array<bigint>"))
    expected = {tuple(sorted(r.items)): r.freq for r in model.freqItemsets.collect() if len(r.items) <= 3}
    got = {tuple(r.itemset): r.support for r in frequent_itemsets(B.presence_bags(_frame(spark, baskets)), s, 3).collect()}
    assert got == expected


def test_very_long_baskets(spark):
    rng = random.Random(11)
    short = [rng.sample(range(1, 10_001), 20) for _ in range(200)]
    bags = B.presence_bags(_frame(spark, [*short, list(range(1, 10_001))]))
    got = {tuple(r.itemset): r.support for r in frequent_itemsets(bags, 4, 3).collect()}
    counts = Counter(v for b in short for v in b)
    common = [v for v in counts if counts[v] >= 3]
    # No set of three items reaches four baskets, so pairs are the longest to count here.
    trimmed = [[v for v in b if v in common] for b in [*short, common]]
    assert got == brute_presence(trimmed, 4, 2, 0)


def test_pairs_of_a_basket_expanded_in_parts(spark):
    bags = B.presence_bags(_frame(spark, [list(range(600)), [1, 599]]))
    got = {tuple(r.itemset): r.support for r in frequent_itemsets(bags, 1, 2).where("k = 2").collect()}
    assert got == {pair: 2 if pair == (1, 599) else 1 for pair in itertools.combinations(range(600), 2)}
