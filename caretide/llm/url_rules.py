"""Allow and block rules for web addresses, found through an index of their rarest word.

A crawl filter has thousands of rules, and trying each on every address is
what makes it slow. Each rule here names words that every matching address
must contain. The rule is filed under the one of them that is rarest in the
addresses at hand; an address looks up only its own words, and only the rules
found there run their regular expression. Everything happens inside the row,
so nothing is shuffled and a host with a third of all pages costs no more than
any other.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretide.llm.columns import let, lower_ascii

_INDEX_TYPE = "array<array<struct<word:string,rank:int,rule:string,action:string,pattern:string>>>"


class UrlRule(NamedTuple):
    """``pattern`` is tried on the address after its scheme, with the host in lower case.

    ``words`` are runs of a-z and 0-9 that stand alone, in any case, in every address the
    pattern matches; a rule without any is tried on every address. Of several matching
    rules the one of the highest ``weight`` decides, then a block, then the first by name.
    """

    name: str
    action: str
    pattern: str
    words: tuple[str, ...]
    weight: int


def _words(literal: str) -> tuple[str, ...]:
    return tuple(w for w in re.split("[^a-z0-9]+", literal.lower()) if w)


def host_rule(rule: str, action: str) -> UrlRule:
    """A rule like ``example.com/en/``: that host and its subdomains, paths starting with ``/en/``.

    Longer rules outweigh shorter ones.
    """
    host, slash, path = rule.partition("/")
    pattern = rf"^(?:[^/?#]*\.)?{re.escape(host.lower())}" + (re.escape("/" + path) if slash else r"(?:[/?#]|\z)")
    ended = re.sub("[A-Za-z0-9]+$", "", path)  # the last word may go on in the address
    return UrlRule(rule, action, pattern, _words(f"{host}/{ended}"), 1000 + len(rule))


def word_rule(phrase: str, action: str) -> UrlRule:
    """A phrase anywhere in the address, in any case, not inside a longer word. Any host rule outweighs it."""
    return UrlRule(phrase, action, rf"(?i)(?<![a-z0-9]){re.escape(phrase)}(?![a-z0-9])", _words(phrase), len(phrase))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _address(url: Column) -> Column:
    return F.concat(url_host(url), F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1), F.lit("")))


def _address_words(address: Column) -> Column:
    return F.array_distinct(F.split(lower_ascii(address), "[^a-z0-9]+"))


def word_counts(urls: DataFrame, url: str, words: Sequence[str]) -> dict[str, int]:
    """In how many addresses each of ``words`` occurs; at most one row per word reaches the caller."""
    found = (
        urls.select(F.explode(_address_words(_address(F.col(url)))).alias("word"))
        .where(F.col("word").isin(list(words)))
        .groupBy("word").count()
    )
    return {r["word"]: r["count"] for r in found.collect()}


def _index(rules: Sequence[UrlRule], counts: dict[str, int]) -> tuple[str, int]:
    """The rules as JSON buckets, each rule filed under the CRC-32 of its rarest word."""
    size = max(1, 2 * len(rules))
    buckets: list[list[dict]] = [[] for _ in range(size)]
    ranked = sorted(rules, key=lambda r: (r.weight, r.action == "block", [-ord(c) for c in r.name]))
    for rank, rule in enumerate(ranked):
        word = min(rule.words, key=lambda w: (counts.get(w, 0), w), default="")
        buckets[zlib.crc32(word.encode()) % size].append(
            {"word": word, "rank": rank, "rule": rule.name, "action": rule.action, "pattern": rule.pattern}
        )
    return json.dumps(buckets), size


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], url: str = "url", default: str = "allow") -> DataFrame:
    """Every row of ``pages`` with ``host``, ``path``, ``url_rule`` and ``url_action``.

    ``url_rule`` is the deciding rule's name, null when none matches, and ``url_action`` its
    action, else ``default``. Addresses that are null, empty or without ``://`` have an empty
    host and path and match no rule. Repeated rows are judged alike. Columns of these four
    names in the input are replaced; all others are kept.
    """
    counts = word_counts(pages, url, sorted({w for r in rules for w in r.words})) if rules else {}
    text, size = _index(rules, counts)
    index = F.from_json(F.lit(text), _INDEX_TYPE)
    link = F.col(url)

    def best(address: Column) -> Column:
        filed = F.transform(
            F.array_union(_address_words(address), F.array(F.lit(""))),
            lambda w: F.filter(F.get(index, (F.crc32(w.cast("binary")) % size).cast("int")), lambda r: r["word"] == w),
        )
        fits = F.filter(F.flatten(filed), lambda r: F.rlike(address, r["pattern"]))
        return F.array_max(F.transform(fits, lambda r: F.struct(r["rank"], r["rule"], r["action"])))

    found = F.when(F.contains(link, F.lit("://")), let(_address(link), best))
    return (
        pages.withColumns({"host": url_host(link), "path": url_path(link), "url_rule": found})
        .withColumn("url_action", F.coalesce(F.col("url_rule")["action"], F.lit(default)))
        .withColumn("url_rule", F.col("url_rule")["rule"])
    )
