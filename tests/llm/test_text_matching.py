"""Contamination, repeated lines, near texts and likelihood against brute force on small tables."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from caretide.llm import contamination, language_model, line_runs, near_texts
from caretide.llm.components import connected

DOCS = "doc_id long, text string, n_words string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def random_words(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


@pytest.fixture(scope="module")
def near_rows():
    rng = random.Random(3)
    rows, passage = [], random_words(rng, 60)
    for size in (4, 9, 12, 21, 40, 150, 700):
        base = random_words(rng, size, 5000)
        rows += [" ".join(edited(rng, base, rng.randrange(0, 1 + size // 25))) for _ in range(12)]
        rows += [" ".join(base[cut:]) for cut in range(0, min(5, size - 3))]
    rows += [" ".join(random_words(rng, 60) + passage) for _ in range(12)]
    rows += [None, "", "  ", "one", "One", "one two", "one  two\n", "x " * 5000, rows[3], rows[3]]
    return [(i * 7 % 1009, t, "clash") for i, t in enumerate(rows)] + [(3, rows[5], "clash")] * 2


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80), (1, 50)])
def test_near_texts_link_exactly_what_brute_force_links(spark, near_rows, n, percent):
    def shingles(text):
        words = re.findall("[^\x20\x09-\x0D]+", lower(text))
        return frozenset(tuple(words[i:i + n]) for i in range(len(words) - n + 1)) or frozenset(
            {tuple(words)} if words else ())

    sets = [shingles(t) for _, t, _ in near_rows]
    parent = list(range(len(sets)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                parent[root(i)] = root(j)
    smallest = {}
    for i, (key, _, _) in enumerate(near_rows):
        smallest[root(i)] = min(key, smallest.get(root(i), key))
    want = Counter((key, len(sets[i]), smallest[root(i)]) for i, (key, _, _) in enumerate(near_rows))
    got = near_texts.link_near_texts(spark.createDataFrame(near_rows, DOCS), n=n, percent=percent)
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got.collect()) == want


def test_signatures_travel_packed_and_shared_ones_are_found():
    rng = np.random.default_rng(5)
    signature = np.repeat(rng.integers(-2**63, 2**63, 5000), 2)
    of = rng.integers(-2**63, 2**63, 10000)
    of[2::4] = of[3::4]  # every other signature has one holder, twice
    packed = [list(near_texts.pack_signatures(signature[part::2], of[part::2], 7)) for part in (0, 1)]
    assert sum(len(a) + len(b) for parts in packed for _, a, b in parts) == 12 * len(of)
    found = []
    for bucket in range(7):
        own = [p for parts in packed for p in parts if p[0] == bucket]
        sets, holders, everyone, place = near_texts.shared_signatures([p[1] for p in own], [p[2] for p in own])
        assert set(holders) == {2} and len(set(everyone)) == len(sets) / 2 and set(place) == {0, 1}
        found += sets.tolist()
    assert sorted(found) == sorted([*of[0::4].tolist(), *of[1::4].tolist()])


def test_large_groups_are_compared_in_blocks(spark, near_rows, monkeypatch):
    docs = spark.createDataFrame(near_rows, DOCS)
    whole = near_texts.link_near_texts(docs, n=3, percent=90).collect()
    monkeypatch.setattr(near_texts, "BLOCK_SETS", 4)
    monkeypatch.setattr(near_texts, "MEETING_SETS", 4)
    assert Counter(near_texts.link_near_texts(docs, n=3, percent=90).collect()) == Counter(whole)


def test_texts_meet_among_many_that_quote_them(spark):
    rng = random.Random(9)
    shared = [f"s{i}" for i in range(29)]
    rows = [(1, " ".join([*shared, "first"])), (None, " ".join([*shared, "second"])), (2, " ".join([*shared, "third"]))]
    for i in range(120):
        begin = rng.randrange(20)
        quote = shared[begin:begin + rng.randrange(6, 20)]
        rows.append((10 + i, " ".join(quote + [f"own{i}_{k}" for k in range(30 - len(quote))])))
    rng.shuffle(rows)
    got = near_texts.link_near_texts(spark.createDataFrame(rows, "doc_id long, text string"), n=3, percent=90).collect()
    assert {(r["doc_id"], r["component_id"]) for r in got} == {(1, 1), (2, 1), (None, 1)} | {
        (10 + i, 10 + i) for i in range(120)}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 60)] + [(9, 9), (6, 5)]
    got = {r["node"]: r["component"] for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 5 for i in range(5, 60)}}


def test_contamination_matches_brute_force(spark):
    rng = random.Random(5)
    items = [" ".join(random_words(rng, size, 30)) for size in (40, 25, 13, 14, 6, 2, 30)]
    items += [items[0][20:90], None, "", "!!", "ÜBER-größe Ünï"]
    tests = [(i, t) for i, t in enumerate(items)] + [(0, items[0]), (None, "w1 w2")]
    texts = [None, "", "...", "über größe", "ÜBER-größe, ünï", "ÜBER GRÖßE ÜNÏ"]
    for _ in range(60):
        words = random_words(rng, rng.randrange(1, 60), 30)
        source = (rng.choice(items[:7])).split()
        begin = rng.randrange(len(source))
        at = rng.randrange(len(words))
        texts.append(" ,".join(words[:at] + source[begin:begin + rng.randrange(40)] + words[at:]).upper())
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], DOCS)
    found = contamination.find_contamination(docs, spark.createDataFrame(tests, "item_id long, text string"))

    def split(text):
        return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    windows = {}
    for key, text in tests:
        words = split(text)
        for i in range(max(1, len(words) - 12) if words and key is not None else 0):
            windows.setdefault(tuple(words[i:i + 13]), set()).add(str(key))
    for r in found.collect():
        words, hit, names = split(r["text"]), set(), set()
        for window, keys in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    names |= keys
        assert (r["n_words"], r["n_hit"], r["items"]) == (len(words), len(hit), sorted(names)), r["text"]
        spans = [r["text"].encode()[s["start"]:s["end"]].decode() for s in r["spans"]]
        assert sum(len(split(s)) for s in spans) == len(hit)


def test_contaminated_stretches_can_be_cut_out(spark):
    passage = " ".join(f"t{i}" for i in range(20))
    filler = " ".join(f"f{i}" for i in range(1000))
    docs = spark.createDataFrame([(1, f"é {filler} {passage} end"), (2, passage), (3, filler), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    found = contamination.find_contamination(docs, items)
    kept = {r["doc_id"]: r["text"] for r in contamination.remove_contamination(found, max_span_words=15).collect()}
    assert kept == {1: f"é {filler}  end", 3: filler, 4: None}
    assert contamination.remove_contamination(found).where("doc_id = 1").first()["text"].count("t7") == 1


def test_repeated_lines_match_brute_force(spark):
    rng = random.Random(11)
    pool = [" ".join(random_words(rng, rng.choice([3, 8, 20, 55]))) for _ in range(30)]
    pool += ["", "  "]
    texts = ["\n".join(rng.choice(pool) for _ in range(rng.randrange(1, 12))) for _ in range(50)]
    texts += [None, "", "\n\n", pool[3] + "\n", texts[0], texts[1]]
    rows = [(i // 2 if i % 9 == 0 else i + 100, t, "clash") for i, t in enumerate(texts)]
    got = line_runs.remove_repeated_lines(spark.createDataFrame(rows, DOCS), min_words=50)
    # Order by key, then by the text's hash, as ties are decided.
    order = [(r["doc_id"], r["text"]) for r in spark.createDataFrame(rows, DOCS).selectExpr(
        "*", "hash(text) h").orderBy("doc_id", "h").collect()]
    lines = [[x for x in (text or "").split("\n") if x.split()] for _, text in order]
    gone = [set() for _ in lines]
    for d, later in enumerate(lines):
        for e, earlier in enumerate(lines[:d + 1]):
            for i in range(len(later)):
                for j in range(len(earlier) if e < d else i):
                    k = 0  # the longest run that both have from here on
                    while i + k < len(later) and j + k < len(earlier) and later[i + k] == earlier[j + k]:
                        k += 1
                    if sum(len(x.split()) for x in later[i:i + k]) >= 50:
                        gone[d].update(range(i, i + k))
    want = Counter((key, tuple(x for i, x in enumerate(own) if i not in out)) for (key, _), own, out in zip(order, lines, gone))
    rows = got.collect()
    assert all(r["n_words"] == "clash" for r in rows)
    assert Counter(
        (r["doc_id"], tuple(x for x in (r["text"] or "").split("\n") if x.split())) for r in rows) == want


def test_short_last_line_of_a_repeated_passage_goes_too(spark):
    long, short = " ".join(f"a{i}" for i in range(60)), " ".join(f"b{i}" for i in range(40))
    docs = spark.createDataFrame(
        [(1, f"{long}\n{short}\none"), (2, f"start\n{long}\n{short}\ntwo"), (3, f"{short}\nthree")], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_runs.remove_repeated_lines(docs).collect()}
    assert got == {1: f"{long}\n{short}\none", 2: "start\ntwo", 3: f"{short}\nthree"}


class PlainBackoff:
    """A backoff model over dictionaries that reads one token after the other."""

    def __init__(self, texts):
        self.seen = Counter(
            tuple(t[i:i + n]) for t in texts for n in range(1, 5) for i in range(len(t) - n + 1))
        self.total = sum(map(len, texts))
        self.distinct = sum(len(run) == 1 for run in self.seen)

    def root(self, token):
        return (self.seen[token,] + 1) / (self.total + self.distinct + 1)

    def arc(self, state, token):
        if not state:
            return self.root(token)
        shorter = self.arc(state[1:], token)
        return (self.seen[*state, token] + 2 * shorter) / (self.seen[state] + 2)

    def score(self, tokens):
        state, passed = (), 0.0
        for token in tokens:
            while state and not self.seen[*state, token]:
                passed += math.log10(2 / (self.seen[state] + 2))
                state = state[1:]
            passed += math.log10(self.arc(state, token))
            state = (*state, token)[-3:]
            while state and not self.seen[state]:
                state = state[1:]
        return passed


def test_likelihood_equals_a_plain_backoff_model(spark):
    rng = random.Random(2)
    texts = [" ".join(random_words(rng, rng.randrange(60), 12)) for _ in range(80)]
    texts += [None, "", " ", "Never seen-before", "W1  w1\tW2", texts[0], texts[1] + " new " + texts[1], "w1 w2 w3 " * 40_000]
    rows = [(i // 2 if i % 9 == 0 else i + 100, t, None if i == 7 else i % 3 > 0, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learned boolean, score string")
    tokens = [lower(t or "").split() + ["</s>"] for _, t, _, _ in rows]
    model = PlainBackoff([t for t, r in zip(tokens, rows) if r[2]])
    want = sorted(
        (key, len(t), sum(model.seen[x,] > 0 for x in t), model.total, sum(math.log10(model.root(x)) for x in t), model.score(t))
        for (key, *_), t in zip(rows, tokens))
    got = sorted(tuple(r) for r in language_model.score_texts(docs, docs["learned"]).collect())
    assert [r[:4] for r in got] == [r[:4] for r in want]
    for r, s in zip(got, want):
        assert r[4:] == pytest.approx(s[4:])


def test_likelihood_of_next_tokens_adds_up_to_one():
    rng = random.Random(3)
    texts = [random_words(rng, 30, 6) + ["</s>"] for _ in range(10)]
    model = PlainBackoff(texts)
    known = {run[0] for run in model.seen if len(run) == 1}
    for state in [(), *[tuple(t[3:3 + n]) for t in texts for n in (1, 2, 3)], ("never", "seen")]:
        assert sum(model.arc(state, token) for token in [*known, "unseen"]) == pytest.approx(1)


def test_likelihood_without_training_rows(spark):
    docs = spark.createDataFrame([(1, "a b a"), (2, None)], "doc_id long, text string")
    got = {tuple(r) for r in language_model.score_texts(docs, F.lit(False)).collect()}
    assert got == {(1, 4, 0, 0, 0.0, 0.0), (2, 1, 0, 0, 0.0, 0.0)}


def test_likelihood_knows_rare_runs_of_a_large_corpus(spark):
    # 600,000 words of filler around two made-up pairs that occur once each
    rows = [(0, "red fox", True), (1, "blue hen", True), (2, "red fox", False), (3, "red hen", False)]
    rows += [(i, "x y " * 30_000, True) for i in range(10, 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learned boolean")
    got = {r["doc_id"]: r for r in language_model.score_texts(docs, docs["learned"]).collect()}
    assert got[2]["train_tokens"] == 600_000 + 4 + 12
    assert got[2]["base_score"] == pytest.approx(got[3]["base_score"])
    assert got[2]["score"] > got[3]["score"] + 4


def test_likelihood_does_not_depend_on_how_the_table_is_cut(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(["left", "right", *random_words(rng, 5, 40)])) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    whole, cut = ({r["doc_id"]: r["score"] for r in language_model.score_texts(d, F.lit(True)).collect()}
                  for d in (docs.coalesce(1), docs.repartition(40, "doc_id")))
    assert whole == pytest.approx(cut)


@pytest.mark.parametrize("run", [
    lambda d: near_texts.link_near_texts(d), lambda d: line_runs.remove_repeated_lines(d),
    lambda d: language_model.score_texts(d, d["doc_id"] > 0),
], ids=["near texts", "repeated lines", "likelihood"])
def test_empty_tables_give_empty_results(spark, run):
    assert run(spark.createDataFrame([], "doc_id long, text string")).count() == 0
