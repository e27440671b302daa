"""Operators that run as plain column expressions, against plain Python versions of what they compute."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from caretide.llm import importance, mixing, url_rules

# Made-up texts with odd spacing, repeats and symbols.
TEXTS = [
    None, "", " \t\n ", "one", "a b c d e f g h a b c d e f g h",
    "x x x x x x x x x x x x", "line one\nline two\n\nline one\n \nline one\r",
    "Ünï cödé 漢字 #tag | <b> $5 & 7% *", " ".join(f"w{i % 11}" for i in range(60)),
    " ".join(f"v{i}" for i in range(3000)) + "\n" + " ".join(f"v{i}" for i in range(9)),
]


def words_of(text):
    return [x for x in re.split("[ \t\n\x0b\f\r]+", text or "") if x]


def repeated(words, n=8):
    runs = {}
    for i in range(len(words) - n + 1):
        runs.setdefault(tuple(words[i:i + n]), []).append(i)
    return len({j for at in runs.values() if len(at) > 1 for i in at for j in range(i, i + n)})


def test_base_counts_match_plain_python(spark):
    docs = spark.createDataFrame(
        [(i, t, "kept", 1.5) for i, t in enumerate(TEXTS)], "doc_id long, text string, extra string, importance double")
    rows = importance.judge_texts(docs, [0.0] * 16).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        words, lines = words_of(r["text"]), [x for x in (r["text"] or "").split("\n") if words_of(x)]
        assert r["extra"] == "kept"
        assert r["n_words"] == len(words)
        assert r["word_chars"] == sum(map(len, words))
        assert r["n_symbols"] == len(re.findall("[#*$%&|<>]", r["text"] or ""))
        assert r["n_dup_lines"] == len(lines) - len(set(lines))
        assert r["n_repeat_words"] == repeated(words)
        assert r["base_failed"] == (len(words) < 20 or 100 * repeated(words) > 30 * len(words))
        assert r["kept"] == (not r["base_failed"])


def test_importance_tells_junk_from_trusted_text(spark):
    good = [(i, " ".join(f"stream{i * k % 13}ing" for k in range(40))) for i in range(1, 41)]
    junk = [(100 + i, " ".join(f"STREAM{i * k % 13}!!" for k in range(40))) for i in range(10)]
    docs = spark.createDataFrame(good + junk, "doc_id long, text string")
    trusted = docs.where("doc_id <= 20").select("doc_id")
    weights = importance.importance_weights(docs, trusted, smoothing=0.5)
    scored = {r["doc_id"]: r["importance"] for r in importance.judge_texts(docs, weights).collect()}
    assert min(scored[i] for i, _ in good) > max(scored[i] for i, _ in junk)


def test_importance_is_the_mean_log_ratio_of_words_and_pairs(spark):
    rng = random.Random(6)
    texts = {i: " ".join(rng.choice("ab cd ef gh ij Ünï 漢字 x! #".split()) for _ in range(rng.randrange(40))) for i in range(60)}
    texts |= {60: None, 61: "", 62: "only"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    trusted = docs.where("doc_id % 3 = 0")
    weights = importance.importance_weights(docs, trusted, buckets=1 << 10, smoothing=2.0)
    got = {r["doc_id"]: r["importance"] for r in importance.judge_texts(docs, weights).collect()}

    def buckets(text):
        words = [w.encode() for w in words_of(text)]
        one = [xxhash.xxh64_intdigest(w, 42) for w in words]
        return [h % 1024 for h in one + [xxhash.xxh64_intdigest(b, a) for a, b in zip(one, words[1:])]]

    corpus = Counter(b for t in texts.values() for b in buckets(t))
    good = Counter(b for i, t in texts.items() if i % 3 == 0 for b in buckets(t))
    share = good.total() / corpus.total()
    for i, t in texts.items():
        ratios = [math.log((good[b] + 2) / (corpus[b] * share + 2)) for b in buckets(t)]
        assert got[i] == pytest.approx(sum(ratios) / len(ratios) if ratios else 0, abs=1e-4)


RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block")]
URLS = [
    "http://a.example.com/en/1", "https://WWW.Example.com/en/x?y#z", "http://www.example.com/EN/1", "http://example.com",
    "http://com/", "http://x.net/es/", "http://x.net/es", "http://notexample.com/en/", "http://example.com?q=/en/",
    None, "", "no scheme/en/", "://", "http://bad-site.org/", "http://notbad-site.org/", "a://b://example.com/en/",
    "http://x.org/\n/en/", "http://x.net/es/://example.com/en/", "http://x.org/path/Bad-Site.html", "http://x.net/es/",
]


def test_url_rules_match_plain_python(spark):
    rules = [url_rules.host_rule(*r) for r in RULES] + [url_rules.word_rule("bad-site", "block")]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    for r in url_rules.judge_urls(pages, rules).collect():
        host, path = "", ""
        if r["url"] and "://" in r["url"]:
            rest = r["url"].split("://", 1)[1]
            host = re.match("[^/?#]*", rest)[0]
            path = re.match("[^?#]*", rest[len(host):])[0]
            host = host.lower()
        fits = [
            (rule, action) for rule, action in RULES
            if ("." + host).endswith("." + rule.split("/", 1)[0]) and path.startswith("/" + rule.split("/", 1)[1]) and host]
        rule, action = max(fits, key=lambda x: len(x[0]), default=(None, "allow"))
        if not fits and re.search("(?<![a-z0-9])bad-site(?![a-z0-9])", (r["url"] or "").lower()):
            rule, action = "bad-site", "block"
        assert (r["host"], r["path"], r["url_rule"], r["url_action"]) == (host, path, rule, action), r["url"]


def test_url_rules_on_nothing(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert url_rules.judge_urls(pages, [url_rules.host_rule("com/", "block")]).count() == 0
    one = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    assert url_rules.judge_urls(one, []).first()["url_action"] == "allow"


def fair_targets(sizes, weights, share, most):
    """Targets by sharing again and again what capped sources leave."""
    names = sorted((n for n in sizes if n is not None)) + [None] * (None in sizes)
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    target, total, capped = {}, share * sum(sizes.values()), set()
    while True:
        rest = total - sum(most * sizes[n] for n in capped)
        free = [n for n in names if n not in capped]
        target = {n: most * sizes[n] if n in capped else rest * weight[n] / sum(weight[m] for m in free) for n in names}
        over = {n for n in free if target[n] > most * sizes[n]}
        if not over:
            return target
        capped |= over


def test_mix_reaches_fair_targets(spark):
    rows = [(i, f"s{i % 7}" if i % 7 else None, (i * 37) % 50 * (20 if i % 7 == 3 else 1), 9) for i in range(3000)]
    rows += [(5000, "empty", 0, 9), (5001, "empty", None, 9), (None, "s1", 3, 9), (7, "s0", 10, 9), (7, "s0", 10, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, target int")
    first, again = (
        sorted(mixing.mix_sources(d).collect(), key=str) for d in (docs, docs.repartition(5)))
    assert first == again and len(first) == len(rows)
    sizes = {}
    for _, source, size, _ in rows:
        sizes[source] = sizes.get(source, 0) + (size or 0)
    want = fair_targets(sizes, (5, 2, 1), 1.5, 2)
    for source, size in sizes.items():
        own = [r for r in first if r["source"] == source]
        assert all(r["source_size"] == size and r["target"] == pytest.approx(want[source]) for r in own)
        assert all(r["taken"] == r["copies"] * (r["size"] or 0) and 0 <= r["copies"] <= 2 for r in own)
        assert abs(sum(r["taken"] for r in own) - want[source]) <= max((r["size"] or 0) for r in own)


def test_documents_are_taken_as_often_as_their_odds_say(spark):
    # Many sources that are alike draw independently: their shares show the chances.
    sizes, sources = [1, 3, 8, 15, 24, 35, 48, 63] * 10, 400
    docs = spark.range(sources * len(sizes)).select(
        F.col("id").alias("doc_id"), F.format_string("s%04d", F.expr(f"id div {len(sizes)}")).alias("source"),
        F.get(F.array(*[F.lit(s) for s in sizes]), F.col("id") % len(sizes)).alias("size"))
    mixed = mixing.mix_sources(docs, weights=(1,), share=1.4)
    taken = {r["size"]: r["n"] for r in mixed.groupBy("size").agg(F.avg(F.col("copies") - 1).alias("n")).collect()}

    def chances(level):
        odds = {s: level * (s + 1) ** 0.5 for s in sizes}
        return {s: o / (1 + o) for s, o in odds.items()}

    low, high = 0.0, 10.0  # the level of odds at which the expected words meet the target
    for _ in range(60):
        level = (low + high) / 2
        short = sum(s * chances(level)[s] for s in sizes) < 0.4 * sum(sizes)
        low, high = (level, high) if short else (low, level)
    want = chances(level)
    assert want[63] > 2 * want[1]
    assert taken == pytest.approx(want, abs=0.03)


def test_mix_of_an_empty_table(spark):
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, source string, size long")).count() == 0


def test_word_count_is_that_of_split_words(spark):
    from caretide.llm.columns import blank_words, word_count
    docs = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    for r in docs.select("text", word_count(F.col("text")).alias("n"), blank_words(F.col("text")).alias("w")).collect():
        assert (r["n"], r["w"] or []) == (len(words_of(r["text"])), words_of(r["text"]))
