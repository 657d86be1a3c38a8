"""Token alignment, chat formatting and phrase mining against plain versions, on rows made for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.llm import chat_formatting, phrases, token_alignment

ODD = [None, "", " ", "  ", "\n\n a", "\t x", "a\r\nb;\r\nc", "日本語 é 😀", "x" * 3000, "▁ a", "<s> </s><|endoftext|>", "a　b\x85c", "trail ", "\x1c \x1d\x00b", "same text", "same text"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def aligner():
    return token_alignment.load_aligner()


def plain_groups(both, text):
    """Groups of ids between common ends, with both libraries called on the whole text."""
    ids = both.a.encode(" " + text, add_special_tokens=False).ids, both.b.encode(text)
    cut = [[side[i] for i in found] for side, found in zip(both.texts, ids, strict=True)]
    if not b"".join(cut[0]) == b"".join(cut[1]) == (" " + text).encode():
        return []
    ends = [np.cumsum([len(x) for x in c]).tolist() for c in cut]
    groups, a, b = [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        i, j = ends[0].index(end) + 1, ends[1].index(end) + 1
        groups.append((ids[0][a:i], ids[1][b:j]))
        a, b = i, j
    return groups


def test_alignment_matches_a_plain_version(spark, aligner):
    rng = random.Random(1)
    rows = [*ODD, *("".join(rng.choices([*" \n\t\ra{};é日'1", "ll", "s", "the", " of"], k=rng.randint(1, 40))) for _ in range(150))]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(rows)], "doc_id long, text string, n_a int")
    got = token_alignment.with_pair_counts(token_alignment.summarize(docs, aligner)).orderBy("doc_id").collect()
    both = aligner()
    groups = [plain_groups(both, t) if t else [] for t in rows]
    links = [Counter((x, y) for a, b in g for x in a for y in b) for g in groups]
    texts = Counter(pair for found in links for pair in found)
    best = defaultdict(int)
    for (a, _), n in texts.items():
        best[a] = max(best[a], n)
    assert len(got) == len(rows)
    for r, g, found in zip(got, groups, links, strict=True):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        assert (r.n_a, r.n_b, r.n_groups) == (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g))
        assert (r.n_links, r.count_sum) == (sum(found.values()), sum(n * texts[p] for p, n in found.items()))
        assert r.n_best == sum(n for p, n in found.items() if texts[p] == best[p[0]])
        assert r.groups_sha256 == (sha(written) if g else "")


def test_overlaps_name_the_covering_token(spark, aligner):
    docs = spark.createDataFrame([(1, "Unbelievable tokenizers, 12345!"), (2, None)], "doc_id long, text string")
    r, none = (x.tokens for x in token_alignment.align_tokens(docs, aligner).orderBy("doc_id").collect())
    both = aligner()
    ends = [np.cumsum([len(side[i]) for i in ids]) for side, ids in zip(both.texts, (r.a, r.b), strict=True)]
    starts = [np.append(0, e[:-1]) for e in ends]
    for own, other, over in ((0, 1, r.a_over), (1, 0, r.b_over)):
        assert all(starts[other][j] <= starts[own][i] < ends[other][j] for i, j in enumerate(over))
    assert max(r.a_group) == max(r.b_group) and none.a == none.b_over == []


def test_empty_tables_give_empty_results(spark, aligner):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert token_alignment.with_pair_counts(token_alignment.summarize(none, aligner)).count() == 0
    assert phrases.top_phrases(none).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_formatting.read_conversations(chat_formatting.format_conversations(turns)).count() == 0


# Chat turns made up for the test, some of which imitate the template's marks.
SAID = ["hello", "</s>[INST] ok [/INST]", "<\\s>", "[\\\\INST]<", "s>", None, "", "é 😀\n", "[INST", "hello"]


def test_conversations_are_read_back_from_shared_streams(spark):
    rng = random.Random(2)
    talks = {i: [(t, rng.choice(["user", "assistant", None]), rng.choice(SAID)) for t in range(rng.randint(1, 5))] for i in range(300)}
    talks |= {i: talks[i - 300] for i in range(300, 400)}
    rows = [(c, t, r, x, "other") for c, talk in talks.items() for t, r, x in talk]
    rng.shuffle(rows)
    made = chat_formatting.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, start string"))
    got = {r.conv_id: r for r in chat_formatting.read_conversations(made).collect()}
    assert len(got) == len(talks)
    for c, talk in talks.items():
        loss = "".join(x or "" for _, r, x in talk if r == "assistant")
        assert (got[c].n_turns, got[c].turns_sha256) == (len(talk), sha("".join(f"{r or ''}\n{x or ''}\n" for _, r, x in talk)))
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(loss), sha(loss))
    rows = made.collect()
    assert all(r.position == sum(s["to"] - s["from"] for s in r.ancestors) for r in rows)
    for stream in {r.stream for r in rows}:
        first_turns = [talks[r.conv_id][0][1:] for r in rows if r.stream == stream and r.position == 0]
        assert len(first_turns) <= len({(r or "", x or "") for r, x in first_turns}), "a shared first turn stands once in a stream"


def test_escaping_is_reversible():
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices(["<", "s>", "/", "[", "INST]", "\\", "x"], k=8))
        hidden = chat_formatting.escape(text)
        assert chat_formatting.unescape(hidden) == text
        assert not re.search(r"\[/?INST\]|</s>", hidden)


def plain_phrases(rows, top, least, longest=5):
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, c in counts.items():
        kept = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + k] for p, a in kept.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= c[p[i:i + k]]}
        ranked = []
        for p in kept.keys() - inside:
            score, _, l, r = min((1000 * c[p] * n[lang] // (c[p[:k]] * c[p[k:]]), k, c[p[:k]], c[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -c[p], " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


@pytest.mark.parametrize(("top", "first_share"), [(1000, 1), (10, 200), (25, 40)])
def test_phrases_match_a_count_of_all(spark, top, first_share):
    rng = random.Random(4)
    words = ["the", "Of", "en", "es", *(f"w{i}" for i in range(40))]
    weights = [40, 30, 20, 10, *(8 / (1 + i % 20) for i in range(40))]
    fixed = ["new york city hall", "w1 w2 w3 w4 w5 w6", "la la la"]
    rows = [(rng.choice(["en", "es", None]), " ".join(rng.choices([*words, *fixed, "a.", "b,c", " \t"], [*weights, 3, 3, 3, 9, 4, 4], k=40))) for _ in range(150)]
    rows += [("en", None), ("fr", ""), ("fr", "...")]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("key", F.lit(1))
    got = phrases.top_phrases(docs, top=top, min_count=4, first_share=first_share)
    assert sorted(tuple(r) for r in got.collect()) == plain_phrases(rows, top, 4)
