"""Learned recommendations and conversion scores on made-up shops with planted tastes."""

import random
from datetime import datetime, timedelta

import pytest

from basketry.operators import conversion
from basketry.plans import learn
from basketry.sources.tables import CATALOG_SCHEMA, SHOP_LOG_SCHEMA


def write_shop(spark, folder, lines, products):
    """Made-up log lines of day, user, session, products and type; product p-N is of family f-N."""
    start = datetime(2026, 3, 2, 12)
    log = [(f"d-{day}", *line, start + timedelta(days=day)) for day, *line in lines]
    spark.createDataFrame(log, SHOP_LOG_SCHEMA).write.parquet(f"{folder}/shop_log.parquet")
    spark.createDataFrame([(f"p-{n}", f"f-{n}", None) for n in products], CATALOG_SCHEMA).write.parquet(f"{folder}/catalog.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def two_tastes(spark, tmp_path_factory):
    """Users with even numbers buy families 0 to 11, others 12 to 23; each has bought seven of the twelve."""
    rng = random.Random(1)
    lines = []
    for u in range(120):
        own = rng.sample(range(12 * (u % 2), 12 * (u % 2) + 12), 7)
        lines += [(rng.randrange(80), f"u-{u}", f"u-{u}_{i}", f"p-{n}", "SALE") for i, n in enumerate(own)]
        lines.append((95, f"u-{u}", f"u-{u}_late", f"p-{23 - own[0]}", "SALE"))
    lines += [(3, "u-200", "u-200_0", ",".join(f"p-{n}" for n in range(24)), "SALE"), (3, "u-201", "u-201_0", "p-1", "VIEW")]
    return write_shop(spark, tmp_path_factory.mktemp("tastes"), lines, range(24))


def test_planted_tastes_are_recommended(spark, two_tastes):
    rows = learn.learned_family_recommendations(spark, two_tastes, n=3).collect()
    by_user = {}
    for r in sorted(rows, key=lambda r: (r.user_id, r.rank)):
        by_user.setdefault(r.user_id, []).append(r)
    # u-200 owns every family, u-201 has bought nothing.
    assert set(by_user) == {f"u-{u}" for u in range(120)}
    own = total = 0
    for user, best in by_user.items():
        assert [r.rank for r in best] == [1, 2, 3] and len({r["item"] for r in best}) == 3
        assert all(a.score >= b.score for a, b in zip(best, best[1:], strict=False))
        taste = int(user[2:]) % 2
        own += sum(int(r["item"][2:]) // 12 == taste for r in best)
        total += 3
    assert own / total > 0.85


def test_few_candidates_are_all_listed_and_none_owned(spark, two_tastes):
    rows = learn.learned_family_recommendations(spark, two_tastes, n=100).collect()
    assert len(rows) == 120 * (24 - 7)
    assert learn.learned_family_recommendations(spark, two_tastes, cut_day=0).count() == 0


def test_items_scored_in_slices_give_the_same_ranking(spark):
    from basketry.operators.tastes import best_new_items

    rng = random.Random(2)
    vector = lambda: [rng.gauss(0, 1) for _ in range(4)]
    items = spark.createDataFrame([(i, vector()) for i in range(40)], "id int, features array<float>")
    users = spark.createDataFrame([(f"u-{u}", vector(), rng.sample(range(40), u)) for u in range(38)], "user_id string, features array<float>, owned array<int>")
    whole, sliced = (sorted(map(tuple, best_new_items(users, items, 6, size).collect())) for size in (1000, 7))
    assert whole == sliced and len(whole) == sum(min(6, 40 - u) for u in range(38))


def test_conversion_is_learned_from_views_alone(spark):
    """Sessions that view f-1 nearly always end in a sale, others seldom; what was bought is no input."""
    rng = random.Random(3)
    events = []
    for s in range(3000):
        good = rng.random() < 0.5
        events.append((f"s-{s}", "VIEW", [f"f-{rng.randint(2, 20)}", *(["f-1"] if good else [])]))
        if rng.random() < (0.9 if good else 0.1):
            events.append((f"s-{s}", "SALE", ["f-99"]))
    events += [("only-sale", "SALE", ["f-1"]), (None, "VIEW", ["f-1"]), ("odd", None, ["f-1"])]
    sessions = conversion.viewed_sessions(spark.createDataFrame(events, "session_id string, event_type string, families array<string>"))
    rows = [r for r in conversion.score_conversion(sessions).collect() if r.held_out]
    assert sessions.count() == 3000 and 200 < len(rows) < 400
    assert all("f-99" not in r.viewed for r in rows)
    for good in (True, False):
        scores = [r for r in rows if ("f-1" in r.viewed) == good]
        mean = sum(r.score for r in scores) / len(scores)
        assert abs(mean - sum(r.converted for r in scores) / len(scores)) < 0.1 and (mean > 0.5) == good


def test_one_outcome_gives_its_share(spark):
    events = spark.createDataFrame([(f"s-{i}", "VIEW", ["f-1"]) for i in range(50)], "session_id string, event_type string, families array<string>")
    sessions = conversion.viewed_sessions(events)
    assert {r.score for r in conversion.score_conversion(sessions).collect()} == {0.0}
    assert conversion.score_conversion(sessions.limit(0)).count() == 0
