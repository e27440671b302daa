"""Repeated passages, the dataset manifest and conversation beginnings against plain Python on small tables."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from caretide.llm import conversations, manifest, substrings

WORD = re.compile("[^\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# Passages


def without_repeats(docs, length):
    """Words left of each distinct (key, text), in order of key."""
    seen, left = {}, {}
    for place in sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0)):
        words = WORD.findall(place[1] or "")
        gone = set()
        for i in range(len(words) - length + 1):
            if seen.setdefault(tuple(words[i:i + length]), (place, i)) != (place, i):
                gone.update(range(i, i + length))
        left[place] = [w for i, w in enumerate(words) if i not in gone]
    return left


@pytest.fixture(scope="module")
def passage_rows():
    rng = random.Random(7)

    def text(n, vocabulary=900):
        return [f"wörd{rng.randrange(vocabulary)}" for _ in range(n)]

    shared, license_lines = text(60), text(25)
    rows = [text(30) + shared[rng.randrange(20):rng.randrange(30, 60)] + text(10) for _ in range(30)]
    rows += [license_lines + text(3) for _ in range(40)]
    rows += [text(12) * 4, text(1) * 60, text(3) * 30, text(400, 3), text(20_000, 5_000) + shared]
    texts = [rng.choice([" ", "\n", " \t "]).join(r) for r in rows] + ["", "   ", None, "one", " two  words\n"]
    rng.shuffle(texts)
    return [(None if i == 40 else i, t) for i, t in enumerate(texts)] + [(3, texts[3])]


@pytest.mark.parametrize("length,prefix", [(20, 8), (6, 3), (5, 5)])
def test_only_first_occurrences_of_passages_stay(spark, passage_rows, length, prefix):
    docs = spark.createDataFrame([(k, t, "clash", 5) for k, t in passage_rows],
                                 "doc_id long, text string, n_removed string, `start` int").repartition(3)
    got = substrings.remove_repeated_passages(docs, length=length, prefix=prefix).collect()
    want = without_repeats(set(passage_rows), length)
    assert len(got) == len(passage_rows)
    originals = dict(passage_rows)
    for r in got:
        left, words = want[r.doc_id, originals[r.doc_id]], WORD.findall(originals[r.doc_id] or "")
        assert WORD.findall(r.text or "") == left, r.doc_id
        assert (r.n_words, r.n_removed, r.start) == (len(words), len(words) - len(left), 5)
        if not r.n_removed:
            assert r.text == originals[r.doc_id]


def test_no_texts_have_no_passages(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert substrings.remove_repeated_passages(docs).collect() == []


# Manifest


def hash_tree(nodes):
    """Root of some digests and, for each, its siblings from the bottom up."""
    siblings, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        pairs = [(nodes[i:i + 2], under[i:i + 2]) for i in range(0, len(nodes), 2)]
        for run, leaves in pairs:
            for j, of_node in enumerate(leaves):
                for leaf in of_node:
                    siblings[leaf].append("".join(run[:j] + run[j + 1:]))
        nodes, under = [sha("".join(run)) for run, _ in pairs], [sum(leaves, []) for _, leaves in pairs]
    return nodes[0], siblings


def test_every_row_proves_its_place_in_the_manifest(spark):
    sizes = {None: 3, "": 1, "de": 256, "en": 1500, "fr": 257, "日本": 2}
    rows = [(i if i != 700 else None, lang) for i, lang in enumerate(l for l, n in sizes.items() for _ in range(n))]
    rows += [rows[5]] * 2  # repeated rows are leaves too
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], "id long, lang string, root string, n string")
    table = table.withColumn("leaf", manifest.row_digest(F.col("id"), F.col("lang")))
    got = manifest.prove_rows(table, "leaf", "lang", "id").select(
        "id", "lang", "n", "leaf", "subroot", "root", manifest.path_digest(F.col("path")).alias("proof"),
        manifest.fold_path(F.col("leaf"), F.col("path")).alias("folded"),
        manifest.fold_path(F.lit(sha("another row")), F.col("path")).alias("tampered")).collect()

    def field(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    want, subroots, groups = [], [], sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    for g in groups:
        leaves = sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] is not None, r[0]))
        digests = [sha(field(i) + field(lang)) for i, lang in leaves]
        subroot, siblings = hash_tree(digests)
        subroots.append(subroot)
        want.append((leaves, digests, siblings))
    root, above = hash_tree(subroots)
    expected = [
        (i, lang, "y", leaf, subroots[g], root, sha("".join(beside + above[g])), root)
        for g, group in enumerate(want) for (i, lang), leaf, beside in zip(*group)]
    assert sorted(map(str, expected)) == sorted(str(tuple(r)[:-1]) for r in got)
    assert all(r.tampered != root for r in got)


def test_small_manifests(spark):
    schema = "id long, lang string, leaf string"
    assert manifest.prove_rows(spark.createDataFrame([], schema), "leaf", "lang", "id").collect() == []
    [only] = manifest.prove_rows(spark.createDataFrame([(1, "de", sha("a"))], schema), "leaf", "lang", "id").collect()
    assert only.root == only.subroot == only.leaf and only.path == []


# Conversations


def beginnings(talks):
    """The rows that shared_beginnings should give for {conv_id: [(role, text)]}."""
    nodes, children = {}, {}
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    for node in nodes:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved = {}, {}
    for node in sorted(nodes, key=len, reverse=True):
        below = children.get(node, [])
        words = len(WORD.findall(node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + (len(nodes[node]) - 1) * words
    return {
        (min(m), len(n), min(nodes[n[:-1]]) if n else None, len(m), len(children.get(n, [])), leaves[n], saved[n],
         sha(",".join(map(str, sorted(c for c in m if len(talks[c]) == len(n))))))
        for n, m in nodes.items()}


def test_beginnings_of_conversations(spark):
    rng = random.Random(4)  # all turns here are made up for the test
    long_talk = [("user", f"step {i}") for i in range(45)]
    talks = {-3: [("user", "hi")], 7: [], 9000: [], 5: [("", "")], 6: [("", "hi"), ("hi", "")]}
    for c in range(10, 130):
        turns = [(rng.choice(["user", "bot"]), rng.choice(["hi", "yes", "no no", "a\nb c"])) for _ in range(rng.randrange(12))]
        talks[c] = rng.choice([turns, long_talk[:rng.randrange(46)] + turns, turns[:2]])
    rows = [(c, i or None, r or None, t or None, "clash") for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", "")],
                                  "conv_id long, turn int, role string, text string, depth string")
    everyone = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = [tuple(r) for r in conversations.shared_beginnings(turns, everyone).collect()]
    assert len(got) == len(set(got))
    assert set(got) == beginnings(talks)


def test_conversations_that_go_on_past_a_span(spark, monkeypatch):
    monkeypatch.setattr(conversations, "SPAN", 4)
    shared = [("user", str(i % 7)) for i in range(150)]  # made up for the test
    talks = {1: shared, 2: shared[:100] + [("bot", "x y")] * 60, 3: shared}
    turns = spark.createDataFrame([(c, i, *t) for c, ts in talks.items() for i, t in enumerate(ts)],
                                  "conv_id long, turn int, role string, text string")
    assert {tuple(r) for r in conversations.shared_beginnings(turns).collect()} == beginnings(talks)
    assert conversations.shared_beginnings(turns.limit(0)).collect() == []
