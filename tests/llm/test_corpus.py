"""The corpus operators on small rows made for the tests, against plain versions in Python."""

import itertools
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from basketry.llm import (components, decontamination, embedding_dup, language_id, line_dedup, near_dup,
                          personal_data, quality, sentencepiece_codec, sharding, tables)
from basketry.llm.words import slices

WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "nu", "ra", "so", "ti") for b in ("da", "fe", "gi", "ho", "ju", "ka", "le", "po")]
ODD = [None, "", " ", "\n\n", "a", "a", "...", "日本語 é 😀", "x" * 30_000]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def texts(spark, rows, **extra):
    """Rows of doc_id and text, with a column named like one that an operator makes."""
    df = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc_id long, text string")
    return df.withColumns({"key": F.lit("k"), "pos": F.lit(1), "lang": F.lit(None).cast("string")} | extra)


def test_shards_only_gain_rows_when_one_is_added(spark):
    df = spark.range(4000).withColumns({
        "shard": sharding.rendezvous_shard(F.col("id"), [1, 1, 2]), "grown": sharding.rendezvous_shard(F.col("id"), [1, 1, 2, 1])})
    assert df.where("grown <> shard and grown <> 3").count() == 0
    sizes = dict(df.groupBy("shard").count().collect())
    assert abs(sizes[2] - 2000) < 200
    slots = sharding.shard_slots(df.withColumn("hot", F.lit(0)), "hot").select("slot").toPandas().slot
    assert sorted(slots) == list(range(4000))
    assert sharding.shard_slots(df.where("false")).count() == 0


def plain_line_dedup(docs, min_words):
    lines = {d: [x.rstrip() for x in t.split("\n")] for d, t in docs}
    places = [(d, p) for d, _ in docs for p in range(len(lines[d]))]
    gone = set()
    for n, (d, p) in enumerate(places):
        best = 0
        for e, q in places[:n]:
            k = 0
            while p + k < len(lines[d]) and q + k < len(lines[e]) and lines[d][p + k] == lines[e][q + k]:
                k += 1
            best = max(best, k)
        if best and sum(len(x.split()) for x in lines[d][p:p + best]) >= min_words:
            gone |= {(d, i) for i in range(p, p + best)}
    return {d: "\n".join(x for i, x in enumerate(t.split("\n")) if (d, i) not in gone) for d, t in docs}


def test_line_dedup_removes_what_brute_force_removes(spark):
    rng = random.Random(2)
    rows = ["\n".join(rng.choice(["a b", "c", "d e f", "g", "h i", ""]) for _ in range(rng.randint(1, 14))) for _ in range(20)]
    got = line_dedup.drop_later_copies(texts(spark, rows), min_words=4)
    assert {r.doc_id: r.text for r in got.collect()} == plain_line_dedup(list(enumerate(rows)), 4)


def test_near_duplicates_form_classes(spark):
    base = [prose(i, 200) for i in range(3)]
    edited = base[0].replace(" ", " x ", 1)
    rows = [*base, edited, base[1], *ODD]
    got = {r.doc_id: r.class_id for r in near_dup.near_duplicate_classes(texts(spark, rows)).collect()}
    assert [got[i] for i in range(5)] == [0, 1, 2, 0, 1]
    assert got[5] == 5 and got[9] == got[10] == 9
    assert near_dup.keep_one_of_each_class(texts(spark, rows)).count() == len(set(got.values()))


def test_similar_texts_are_linked_among_many_that_share_a_passage(spark):
    passage = prose(0, 175).split()
    rows = []
    for i in range(60):
        other = [*passage]
        for j, word in enumerate("xyzw"):
            other[8 + i % 5 + 40 * j] = word
        rows += [" ".join([*words, prose(100 + i, 25)]) for words in (passage, other)]
    got = {r.doc_id: r.class_id for r in near_dup.near_duplicate_classes(texts(spark, rows)).collect()}
    assert [got[i] for i in range(len(rows))] == [i // 2 * 2 for i in range(len(rows))]


def test_copies_of_one_text_are_one_class_though_unlike_each_other(spark):
    original = prose(7, 400).split()
    rows = [" ".join(original)]
    for i in range(60):
        copy = [*original]
        for place in random.Random(i).sample(range(0, 400, 8), 5):
            copy[place] = f"edit{i}"
        rows.append(" ".join(copy))
    got = near_dup.near_duplicate_classes(texts(spark, rows)).select("class_id").distinct().collect()
    assert [r.class_id for r in got] == [0]


def classes_of_all_pairs(spark, rows):
    """The smallest row number that chains of similar texts lead to, found by comparing all pairs."""
    rarity = near_dup.word_rarity(texts(spark, rows))
    _, data, offsets = next(slices(pa.array(rows)))
    doc, key, weight = near_dup.shingles(data, offsets, rarity)
    bags = [dict(zip(key[doc == i].tolist(), np.exp(weight[doc == i]).tolist(), strict=True)) for i in range(len(rows))]
    root = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        both = sum(min(w, bags[j][k]) for k, w in bags[i].items() if k in bags[j])
        if both >= 0.8 * (sum(bags[i].values()) + sum(bags[j].values()) - both) and root[i] != root[j]:
            low, high = sorted((root[i], root[j]))
            root = [low if r == high else r for r in root]
    return root


def test_near_duplicate_classes_match_all_pairs(spark):
    rng, rows = random.Random(9), []
    for family in range(40):
        words = prose(200 + family, rng.randint(20, 300)).split()
        for _ in range(rng.randint(1, 6)):
            copy = [*words]
            for _ in range(rng.randint(0, max(1, len(words) // 60))):
                copy[rng.randrange(len(words))] = f"new{rng.random()}"
            rows.append(" ".join(copy))
    got = {r.doc_id: r.class_id for r in near_dup.near_duplicate_classes(texts(spark, rows)).collect()}
    assert [got[i] for i in range(len(rows))] == classes_of_all_pairs(spark, rows)


def test_similar_texts_are_linked_where_every_passage_is_common(spark):
    rng = random.Random(2)
    usual, changed = ([prose(1000 * kind + i, 12) for i in range(24)] for kind in (0, 1))
    variants = set()
    while len(variants) < 300:
        variants.add(frozenset(rng.sample(range(24), rng.randint(1, 3))))
    rows = [" ".join((changed if i in places else usual)[i] for i in range(24)) for places in sorted(variants, key=sorted)]
    got = {r.doc_id: r.class_id for r in near_dup.near_duplicate_classes(texts(spark, rows)).collect()}
    assert [got[i] for i in range(len(rows))] == classes_of_all_pairs(spark, rows)


def test_unlike_texts_stay_when_ids_are_missing_or_repeat(spark):
    rows = [(None, prose(1, 50)), (None, prose(2, 50)), (7, prose(3, 50)), (7, prose(4, 50)), (7, prose(4, 50)), (8, prose(1, 50))]
    kept = near_dup.keep_one_of_each_class(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in kept) == sorted(prose(i, 50) for i in range(1, 5))


def test_components_match_a_plain_search(spark):
    rng = random.Random(4)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(1000, 1040)]
    got = dict(components.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    root = {n: n for link in links for n in link if link[0] != link[1]}
    for _ in root:
        for a, b in links:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    assert {n: got[n] for n in root} == root


def test_linked_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((300, 16))
    x[100:200] = x[:100] + rng.normal(0, 0.25, (100, 16))
    x[200] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(300, None), (301, []), (302, [0.0] * 16), (303, [float("nan")] * 16), (304, [1.0])]
    got = embedding_dup.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas().set_index("vec_id").sort_index()
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    assert got.n_links.tolist() == [*((unit @ unit.T >= 0.95).sum(axis=1) - 1), 0, 0, 0, 0, 0]
    assert got.component_id[200] == 0 and not got.kept[200] and got.kept[300]


def test_benchmark_items_are_found_with_edits(spark):
    items = [prose(50 + i, 40) for i in range(4)]
    edited = items[1][:60] + "zzzz" + items[1][62:]
    rows = [f"{prose(9, 30)} {items[0].upper()}", f"{edited}\n{prose(8, 20)}", prose(7, 80), *ODD]
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, ""), (10, "a")], "item_id long, text string")
    got = decontamination.benchmark_hits(texts(spark, rows), benchmark).orderBy("doc_id").collect()
    assert [r.item_ids for r in got] == [[0], [1], [], *([[]] * len(ODD))]


def test_edit_distance_matches_a_plain_table():
    rng = random.Random(3)
    for _ in range(200):
        item, text = ("".join(rng.choices("abc", k=rng.randint(n, 12))) for n in (1, 0))
        row = [0] * (len(text) + 1)
        for i, c in enumerate(item):
            new = [i + 1]
            for j, d in enumerate(text):
                new.append(min(row[j] + (c != d), row[j + 1] + 1, new[j] + 1))
            row = new
        masks = {c: sum(1 << i for i, d in enumerate(item) if d == c) for c in item}
        assert decontamination.distance_within(item, text, masks, 99) == min(row)


def test_pieces_decode_to_the_same_text(spark):
    codec = sentencepiece_codec.load_codec()
    rows = [*ODD, "▁ a▁b", "  two  spaces ", "<s> </s>", "line\n\n next", prose(1, 50)]
    df = sentencepiece_codec.decode(sentencepiece_codec.encode(texts(spark, rows), codec), codec)
    assert df.where("not (text <=> decoded)").count() == 0


def test_pieces_have_the_highest_total_score():
    pieces = [("<unk>", 0.0, "control"), ("▁", -2.0, "normal"), ("a", -2.5, "normal"), ("b", -2.6, "normal"), ("ab", -3.0, "normal"), ("ba", -2.0, "normal"), ("▁ab", -6.5, "normal")]
    pieces += [(f"<0x{i:02X}>", 0.0, "byte") for i in range(256)]
    codec, score = sentencepiece_codec.Codec(pieces), {t: s for t, s, k in pieces if k == "normal"}

    def best(rest):
        return max((score[rest[:n]] + best(rest[n:]) for n in range(1, 4) if rest[:n] in score), default=-99) if rest else 0

    for word in ("ab", "aba", "abab", "baab", "bbaaba"):
        ids = codec.encode([word])[0]
        assert math.isclose(sum(pieces[i][1] for i in ids), best("▁" + word), abs_tol=1e-5)


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: all(int(x) <= 255 for x in m.split("."))),
    "card": (r"[0-9]([ -]?[0-9])+", lambda m: 16 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def test_personal_data_is_found_by_form_and_by_context(spark):
    # Addresses and numbers are made up for the test.
    rows = ["a@b.c.d_x@y.zz 😀 1.2.3.4.5.6.7.8 999.1.1.1", "+1 (((", "+12345678 +1-2-3-4-5-6-7-8 4111 1111 1111 1111", "x@y.com@z.com.au",
            "é+33 1 23 45 67 89. 4111-1111-1111-1111-2 1.1.1.1@a.b", *ODD, *(f"please call me at +1 555 000 {i:04d} soon" for i in range(9)),
            "please call me at 555-1234 soon", "the code 555-1234 again"]
    plain = lambda t: [(k, m.start(), m.end()) for k, (p, ok) in PLAIN.items() for m in re.finditer(p, t or "") if ok(m[0])]
    got = personal_data.personal_spans(texts(spark, rows)).orderBy("doc_id").collect()
    assert [[(s.kind, s.start, s.end) for s in r.plain] for r in got] == [plain(t) for t in rows]
    assert [(r.doc_id, s.start, s.end) for r in got for s in r.learned] == [(len(rows) - 2, 18, 26), (len(rows) - 1, 9, 17)]


def test_quality_is_learned(spark):
    rows = [prose(i, 60) if i % 3 else " ".join([WORDS[i % 64]] * 60) for i in range(400)]
    df = texts(spark, [*rows, *ODD]).withColumn("quality", (F.col("doc_id") % 3 > 0).cast("int"))
    got = quality.score_quality(df, df.where("doc_id < 300")).where("score is not null").collect()
    assert len(got) == len(rows) + len(ODD)
    assert sum((r.score >= 0.7) == bool(r.quality) for r in got if 300 <= r.doc_id < 400) >= 95
    assert {r.score for r in quality.score_quality(df, df.where("false")).collect()} == {0.5}


def test_quality_knows_words_that_only_texts_without_labels_have(spark):
    draw = lambda seed, *parts: " ".join(random.Random(seed).choices([w for p in parts for w in WORDS[16 * p:16 * p + 16]], k=40))
    labelled = [draw(i, i % 2) for i in range(200)]
    linking = [draw(i, i % 2, i % 2 + 2) for i in range(200, 600)]
    rows = [*labelled, *linking, *(draw(i, i % 2 + 2) for i in range(600, 700))]
    df = texts(spark, rows).withColumn("quality", (F.col("doc_id") % 2).cast("int"))
    got = quality.score_quality(df, df.where("doc_id < 200")).where("doc_id >= 600").collect()
    assert sum((r.score >= 0.5) == bool(r.quality) for r in got) >= 95


def test_languages_of_the_corpus_are_told_apart(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = language_id.document_languages(spark, data).join(tables.read(spark, data, "documents").select("doc_id", "lang"), "doc_id")
    assert got.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = language_id.identify(texts(spark, ODD), {})
    assert [r.lang_pred for r in odd.orderBy("doc_id").collect()][:4] == ["und"] * 4


def test_pipeline_keeps_one_of_each_text(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs, out = tables.read(spark, data, "documents"), corpus_pipeline.run(spark, data)
    assert out.columns == [*docs.columns, "token_ids"]
    assert 0 < out.count() == out.select("text").distinct().count() <= docs.count()
