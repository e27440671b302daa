"""The text operators applied to the whole tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretide.llm import (
    contamination, importance, language_model, line_runs, mixing, near_texts, passages, samples, substrings, surrogates,
    toxicity, url_rules,
)
from caretide.llm.columns import blank_words, remainder, word_count
from caretide.sources.tables import table_path

URL_RULES = (
    url_rules.host_rule("com/", "allow"),
    url_rules.host_rule("example.com/en/", "block"),
    url_rules.host_rule("www.example.com/en/", "allow"),
    url_rules.host_rule("net/es/", "block"),
    url_rules.host_rule("net/fr/", "block"),
    url_rules.word_rule("spam-farm", "block"),
    url_rules.word_rule("cheap-pills", "block"),
    url_rules.word_rule("casino", "block"),
    url_rules.word_rule("xxx", "block"),
)
HOST_RULES = tuple(r.name for r in URL_RULES if "/" in r.name)

#: At most so many labelled texts of each class train a classifier.
SAMPLE_PER_CLASS = 2_000


def _read(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page by host rules and, where none fits, by words in its address."""
    judged = url_rules.judge_urls(_read(spark, sf_dir, "pages").select("page_id", "url"), URL_RULES)
    by_host = F.col("url_rule").isin(*HOST_RULES)
    return judged.select(
        "page_id", "host", "path", F.when(by_host, F.col("url_rule")).alias("rule"),
        F.col("url_action").alias("verdict"), F.when(~by_host, F.col("url_rule")).alias("phrase"))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Base counts, importance and verdict of every document; texts labelled good are the trusted ones."""
    docs = _read(spark, sf_dir, "documents").select("doc_id", "text")
    trusted = _read(spark, sf_dir, "labels").where("quality = 1")
    return importance.judge_texts(docs, importance.importance_weights(docs, trusted)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "importance")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of 150 % of the corpus takes, sources weighted 5, 2, 1 in turn."""
    docs = _read(spark, sf_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document that lie in benchmark passages, and whether they make up 5 % of it."""
    found = contamination.find_contamination(
        _read(spark, sf_dir, "documents").select("doc_id", "text"), _read(spark, sf_dir, "benchmark"), keep_text=False)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("items"), ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without its lines from passages of 50 words or more that came earlier in the corpus."""
    docs = _read(spark, sf_dir, "documents").select("doc_id", "text")
    return line_runs.remove_repeated_lines(docs).select("doc_id", "removed_bytes", "text")


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document repeat 20 earlier words or more, and a digest of those that are left."""
    docs = _read(spark, sf_dir, "documents").select("doc_id", "text")
    left = F.coalesce(F.array_join(blank_words(F.col("text")), " "), F.lit(""))
    return substrings.remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(left, 256).alias("kept_sha256"))


def near_text_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents connected by sharing 90 % of their runs of three words."""
    docs = _read(spark, sf_dir, "documents").select("doc_id", "text")
    return near_texts.link_near_texts(docs, n=3, percent=90).select(
        "doc_id", "n_shingles", "component_id", "text_class")


def text_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of every document, learned from six sevenths of them."""
    docs = _read(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = remainder(F.col("doc_id"), 7) == 2
    scored = language_model.score_texts(docs, ~held_out)
    return scored.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "n_tokens", "n_known", "train_tokens", "base_score", "score")


def quality_model(docs: DataFrame, labels: DataFrame) -> passages.PassageModel:
    """A quality classifier from the labelled documents outside the held-out fifth."""
    learned = remainder(F.col("doc_id"), 5) != 0
    return passages.train_passage_model(
        samples.labelled_texts(docs, labels, "quality", learned, SAMPLE_PER_CLASS))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document as the labels of others mark it."""
    docs = _read(spark, sf_dir, "documents").select("doc_id", "text")
    model = quality_model(docs, _read(spark, sf_dir, "labels"))
    return passages.score_quality(docs, model, keep_text=False).select(
        "doc_id", F.coalesce(remainder(F.col("doc_id"), 5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document as the labels of others mark it; a fourth of the labels is held out."""
    docs = _read(spark, sf_dir, "documents").select("doc_id", "text")
    learned = remainder(F.col("doc_id"), 4) != 2
    model = toxicity.train_toxicity_model(samples.labelled_texts(
        docs, _read(spark, sf_dir, "labels"), "toxic", learned, SAMPLE_PER_CLASS))
    return toxicity.score_toxicity(docs, model, keep_text=False).select(
        "doc_id", F.coalesce(~learned, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def private_data_replaced(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with personal data and secrets replaced by made-up values of the same kind.

    The key comes from the setting ``caretide.surrogate.key``; without it, from a fixed text,
    which is fine for trials only.
    """
    key = spark.conf.get("caretide.surrogate.key", "trial key")
    docs = _read(spark, sf_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, key).select("doc_id", "n_replaced", "text")
