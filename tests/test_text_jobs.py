"""Jobs over text files and purchase sequences, against plain Python over the same rows."""

from collections import Counter
from itertools import combinations

import pytest

from basketry.plans import mine, text_files
from basketry.sources import tables, text


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sessions_from_text_are_those_of_the_tables(spark, data_root, tmp_path, folder):
    data = f"{data_root}/{folder}"
    log = tables.read_shop_log(spark, data).where("session_id is not null and products is not null and event_type is not null")
    text.write_shop_events_text(log, f"{tmp_path}/log")
    text.write_catalog_text(tables.read_catalog(spark, data), f"{tmp_path}/catalog")
    got = text_files.session_file_from_text(spark, f"{tmp_path}/log", f"{tmp_path}/catalog", str(tmp_path)).collect()
    sessions = mine.build_family_sessions(spark, data, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == sorted((s.session_id, ",".join([s.day, s.user_id, s.session_id, ";".join(s["items"]), s.event_type])) for s in sessions)
    assert sorted(r.value for r in text.read_lines(spark, f"{tmp_path}/session_file_from_text/sessions").collect()) == sorted(r.line for r in got)


def test_malformed_text_lines_are_set_aside_as_written(spark, tmp_path):
    # Made-up lines: a good one, a missing field, a surplus field, a bad product.
    lines = ["d-0\tu-1\tu-1_0\tp-1, p-2\tSALE", "d-0\tu-1\tp-1\tSALE", "d-0\tu-1\tu-1_0\tp-1\tSALE\t", " d-0\tu-1\tu-1_0\tq-1\tSALE"]
    (tmp_path / "log").write_text("\n".join(lines) + "\n")
    (tmp_path / "catalog").write_text("p-1; f-7;x\np-2;f-12\np-3\n")
    got = text_files.session_file_from_text(spark, f"{tmp_path}/log", f"{tmp_path}/catalog", str(tmp_path))
    assert [tuple(r) for r in got.collect()] == [("u-1_0", "d-0,u-1,u-1_0,f-12;f-7,SALE")]
    aside = text.read_lines(spark, f"{tmp_path}/session_file_from_text/quarantine")
    assert sorted(r.value for r in aside.collect()) == sorted(lines[1:])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_format_comes_back_as_written(spark, data_root, tmp_path, folder):
    data = f"{data_root}/{folder}"
    got = text_files.text_format_round_trips(spark, data, out_dir=str(tmp_path)).collect()
    formats = {"log": ("shop_log", "\t", [0, 1, 2, 3, 4], 5), "catalog": ("catalog", ";", [0, 1, 2], 2),
               "session": ("session_lines", ",", [0, 1, 2, 3, 4], 5), "rule": ("rule_lines", ";", [2, 3, 4], 3)}
    for name, (table, sep, columns, wanted) in formats.items():
        expected = Counter()
        for row in tables.read_table(spark, data, table).collect():
            fields = [row[c] for c in columns]
            line = sep.join(fields[:fields.index(None)] if None in fields else fields)
            parts = line.split(sep)
            if len(parts) == wanted or name == "catalog" and len(parts) > wanted:
                items = {"log": parts[3:4], "session": parts[3:4]}.get(name, parts[1:2])[0]
                items = [items.replace(" ", "")] if name == "catalog" else items.strip("[]").split(";" if name == "session" else ",")
                expected[line, tuple(parts[:wanted]), tuple(i.strip(" ") for i in items if i.strip(" "))] += 1
        assert Counter((r.line, tuple(r.fields), tuple(r["items"])) for r in got if r.format == name) == expected
    tuples = [r for r in got if r.format == "tuple"]
    assert tuples and all(r.line == f"({r.fields[0]},{' '.join(r['items'])})" for r in tuples)


def test_purchase_sequences_match_a_search_of_every_pattern(spark, small_dir, tmp_path):
    days: dict = {}
    for s in mine.build_family_sessions(spark, small_dir, str(tmp_path)).where("event_type = 'SALE'").collect():
        days.setdefault(s.user_id, {}).setdefault(int(s.day[2:]), set()).update(int(i[2:]) for i in s["items"])
    users = Counter()
    for steps in days.values():
        steps = [steps[d] for d in sorted(steps)]
        held = {((i,),) for s in steps for i in s} | {(pair,) for s in steps for pair in combinations(sorted(s), 2)}
        held |= {((i,), (j,)) for a, b in combinations(steps, 2) for i in a for j in b}
        users.update(held)
    least = max(2, len(days) // 20)
    got = mine.frequent_purchase_sequences(spark, small_dir, min_support=least, max_items=2).collect()
    assert {tuple(map(tuple, r.pattern)): r.users for r in got} == {p: n for p, n in users.items() if n >= least}
    assert len(got) > 0
