"""Text formats: exact round trips through fresh folders, plus the literal lines."""

import os
import tempfile

from basketry.sources import text


def _lines(path):
    out = []
    for root, _, files in os.walk(path):
        for f in files:
            if f.startswith("part-"):
                with open(os.path.join(root, f)) as fh:
                    out += [(os.path.basename(root), line.rstrip("\n")) for line in fh]
    return sorted(out)


def test_sessions_round_trip(spark):
    df = spark.createDataFrame(
        [("d-0", "u-1", "u-1_0", ["f-1", "f-2"], "SALE"), ("d-1", "u-2", "u-2_0", ["f-12"], "VIEW")],
        "day string, user_id string, session_id string, items array<string>, event_type string",
    )
    path = tempfile.mkdtemp(prefix="sessions-") + "/out"
    text.write_sessions_csv(df, path)
    assert [l for _, l in _lines(path)] == ["d-0,u-1,u-1_0,f-1;f-2,SALE", "d-1,u-2,u-2_0,f-12,VIEW"]
    assert sorted(map(tuple, text.read_sessions_csv(spark, path).collect())) == sorted(map(tuple, df.collect()))


def test_rules_round_trip_per_size(spark):
    rules = spark.createDataFrame(
        [(2, [1], [1, 2], 75.0), (3, [2, 6], [2, 4, 6], 100 * (4 / 6)), (2, [10], [2, 10], 1e-5)],
        "k int, antecedent array<bigint>, itemset array<bigint>, confidence double",
    )
    path = tempfile.mkdtemp(prefix="rules-") + "/out"
    text.write_rules_text(rules, path)
    assert _lines(path) == [("k=2", "[10];[2, 10];0.00001"), ("k=2", "[1];[1, 2];75.0"), ("k=3", "[2, 6];[2, 4, 6];66.66666666666666")]
    back, bad = text.read_rules_text(spark, path)
    assert bad.count() == 0
    assert sorted((r.k, tuple(r.antecedent), tuple(r.itemset), r.confidence) for r in back.collect()) == sorted(
        (r.k, tuple(r.antecedent), tuple(r.itemset), r.confidence) for r in rules.collect()
    )


def test_history_and_matches_round_trip(spark):
    hist = spark.createDataFrame([("u-1", ["f-1", "f-2"])], "user_id string, items array<string>")
    path = tempfile.mkdtemp(prefix="hist-") + "/out"
    text.write_history_csv(hist, path)
    assert [l for _, l in _lines(path)] == ["u-1,f-1 f-2"]
    assert [tuple(r) for r in text.read_history_csv(spark, path).collect()] == [("u-1", ["f-1", "f-2"])]
    matches = spark.createDataFrame([("u-1", ["f-1"], ["f-1", "f-2"])], "user_id string, antecedent array<string>, itemset array<string>")
    mpath = tempfile.mkdtemp(prefix="matches-") + "/out"
    text.write_matches_text(matches, mpath)
    assert [l for _, l in _lines(mpath)] == ["(u-1,f-1,f-1 f-2)"]
    assert [tuple(r) for r in text.read_matches_text(spark, mpath).collect()] == [("u-1", ["f-1"], ["f-1", "f-2"])]


def test_log_and_catalog_text(spark):
    base = tempfile.mkdtemp(prefix="log-")
    # Made-up log lines: one well formed, one with a missing field.
    with open(f"{base}/log.txt", "w") as fh:
        fh.write("d-0\tu-1\tu-1_0\tp-1,p-2\tSALE\nd-0\tu-1\tp-1\tSALE\n")
    rows, bad = text.read_shop_events_text(spark, f"{base}/log.txt")
    assert [tuple(r) for r in rows.collect()] == [("d-0", "u-1", "u-1_0", "p-1,p-2", "SALE")] and bad.count() == 1
    with open(f"{base}/catalog.txt", "w") as fh:
        fh.write("p-5; f-12;size=XL;x\np-1;f-1\n")
    cat, bad = text.read_catalog_text(spark, f"{base}/catalog.txt")
    assert sorted(map(tuple, cat.collect())) == [("p-1", "f-1", None), ("p-5", "f-12", "size=XL;x")]


def test_text_formats_keep_spaces_and_empty_lists(spark, tmp_path):
    sessions = [("d-1", "u-1", "u-1_1", ["f-1", "f-2"], "SALE "), ("d-1", " u-2", "u-2_1", [], 'VI"EW')]
    text.write_sessions_csv(spark.createDataFrame(sessions, "day string, user_id string, session_id string, items array<string>, event_type string"), str(tmp_path / "s"))
    assert sorted(map(tuple, text.read_sessions_csv(spark, str(tmp_path / "s")).collect())) == sorted(sessions)
    text.write_history_csv(spark.createDataFrame([("u-1", [])], "user_id string, items array<string>"), str(tmp_path / "h"))
    assert text.read_history_csv(spark, str(tmp_path / "h")).first()["items"] == []


def test_rule_lines_with_a_surplus_field_are_set_aside(spark, tmp_path):
    (tmp_path / "k=2").mkdir()
    (tmp_path / "k=2" / "part").write_text("[1];[1, 2];75.0\n[1];[1, 3];50.0;9\n")
    rules, rejected = text.read_rules_text(spark, str(tmp_path))
    assert (rules.count(), rejected.count()) == (1, 1)
