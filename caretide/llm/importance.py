"""Text quality by importance: how much more a text looks like trusted text than like the corpus.

Two multinomial distributions over hashed n-grams are counted, one from
trusted texts and one from the whole corpus. A text's importance is the mean
log-likelihood ratio of its n-grams under the two; texts below a fixed
threshold are dropped, so a text's fate never depends on chance. The n-grams
are the words and pairs of neighbouring words as they are written, so spelling,
punctuation and word order all count.

Simple counts (short texts, repeated passages) are computed beside it. All of
it stays in Spark's own expressions: one aggregation into a fixed number of
buckets, then row-by-row scoring without a shuffle.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretide.llm.columns import blank_words, let

BUCKETS = 1 << 14
SYMBOLS = "[#*$%&|<>]"
REPEAT_WORDS = 8


def _ngrams(words: Column, buckets: int) -> Column:
    """Bucket numbers of all words of an array and of all pairs of neighbours."""
    def bucket(*parts: Column) -> Column:
        return F.pmod(F.xxhash64(*parts), F.lit(buckets)).cast("int")

    pairs = F.transform(F.slice(words, F.lit(2), F.size(words)), lambda w, i: bucket(F.get(words, i), w))
    return F.concat(F.transform(words, lambda w: bucket(w)), pairs)


def importance_weights(docs: DataFrame, trusted: DataFrame, text: str = "text", key: str = "doc_id",
                       buckets: int = BUCKETS, smoothing: float = 5.0) -> list[float]:
    """Log ratio of trusted to corpus probability for each bucket, counted over every text.

    ``trusted`` holds the keys of the trusted texts in a column named ``key``. ``smoothing`` is
    added to the count in trusted texts and to the count expected there, so rare n-grams weigh little.
    """
    # The trusted keys grow with the texts, so they are never broadcast.
    marked = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(
        trusted.select(F.col(key).alias("_key"), F.lit(1).alias("_trusted")).distinct().hint("merge"), "_key", "left")
    counts = (
        marked.select(F.explode(let(blank_words(F.col("_text")), lambda w: _ngrams(w, buckets))).alias("bucket"), "_trusted")
        .groupBy("bucket").agg(F.count("*").alias("raw"), F.count("_trusted").alias("target"))
        .collect()  # one row per bucket at most
    )
    seen = {r["bucket"]: (r["raw"], r["target"]) for r in counts}
    share = sum(t for _, t in seen.values()) / max(1, sum(r for r, _ in seen.values()))
    return [
        round(math.log((target + smoothing) / (raw * share + smoothing)), 4)
        for raw, target in (seen.get(b, (0, 0)) for b in range(buckets))
    ]


def importance(words: Column, weights: list[float]) -> Column:
    """Mean weight of the n-grams of an array of words; 0 without words."""
    table = F.from_json(F.lit(json.dumps(weights)), "array<double>")
    total = F.aggregate(_ngrams(words, len(weights)), F.lit(0.0), lambda s, b: s + F.get(table, b))
    return F.when(F.size(words) > 0, total / (2 * F.size(words) - 1)).otherwise(F.lit(0.0))


def repeated_words(words: Column, n: int = REPEAT_WORDS) -> Column:
    """How many words lie in a run of ``n`` words, an even number, that the array holds at least twice (long)."""
    def covered(starts: Column) -> Column:
        return F.aggregate(
            F.transform(starts, lambda s, i: F.least(F.lit(n), F.coalesce(F.get(starts, i + 1) - s, F.lit(n)))),
            F.lit(0).cast("long"), lambda total, x: total + x)

    def starts_of_repeats(ordered: Column) -> Column:
        kept = F.filter(ordered, lambda x, i: (
            F.coalesce(F.get(ordered, i - 1)["run"] == x["run"], F.lit(False))
            | F.coalesce(F.get(ordered, i + 1)["run"] == x["run"], F.lit(False))))
        return F.sort_array(F.transform(kept, lambda x: x["at"]))

    def of_runs(runs: Column) -> Column:
        return F.sort_array(F.transform(runs, lambda r, i: F.struct(r.alias("run"), i.alias("at"))))

    def of_halves(halves: Column) -> Column:
        # A repeated run holds repeated halves, and hardly any other text does: most stop here.
        runs = F.transform(
            F.slice(halves, 1, F.size(halves) - half), lambda h, i: F.xxhash64(h, F.get(halves, i + half)))
        return F.when(F.size(F.array_distinct(halves)) == F.size(halves), F.lit(0).cast("long")).otherwise(
            let(let(let(runs, of_runs), starts_of_repeats), covered))

    def of_hashes(hashes: Column) -> Column:
        halves = F.transform(
            F.slice(hashes, 1, F.size(hashes) - half + 1),
            lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, half)]))
        return let(halves, of_halves)

    half = n // 2
    return F.when(F.size(words) > n, let(F.transform(words, lambda w: F.xxhash64(w)), of_hashes)).otherwise(
        F.lit(0).cast("long"))


def repeated_lines(text: Column) -> Column:
    """How many lines that hold a word equal an earlier line of the text (long)."""
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.rlike(x, F.lit("[^ \\t\\n\\x0B\\f\\r]")))
    return F.coalesce(let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))), F.lit(0)).cast("long")


def judge_texts(docs: DataFrame, weights: list[float], text: str = "text", min_importance: float = -0.05,
                min_words: int = 20, max_repeated_percent: int = 30) -> DataFrame:
    """Every row with its counts, ``importance``, ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than ``min_words`` words or with more than
    ``max_repeated_percent`` of them in repeated runs; it is kept when it passes them and its
    importance reaches ``min_importance``. Null and empty texts have no words and fail. Repeated
    rows are judged alike. Input columns named like the added ones are replaced, others kept.
    """
    body = F.coalesce(F.col(text), F.lit(""))

    def measures(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).alias("n_repeat_words"),
            importance(words, weights).alias("importance"),
        )

    found = docs.withColumn("_measures", let(blank_words(body), measures)).withColumns({
        "n_symbols": (F.char_length(body) - F.char_length(F.regexp_replace(body, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": repeated_lines(body),
    })
    found = found.withColumns({
        c: F.col("_measures")[c] for c in ("n_words", "word_chars", "n_repeat_words", "importance")}).drop("_measures")
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("importance") >= min_importance))
