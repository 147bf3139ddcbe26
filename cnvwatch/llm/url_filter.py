"""Judging web addresses by rules, and by the words in their host and path.

Host names run words together. Words and their frequencies are learned from the
pages' own text, and a Viterbi search splits each part of a host into its
likeliest words. A multinomial naive Bayes model then weighs the words of host
and path. It learns from the addresses themselves: those with a word of
unwanted trade count as examples to block, all others as examples to allow, so
words that keep such company, like a host's other half, count as well.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cnvwatch.llm.batches import map_columns

#: (host and path, verdict); a rule holds for the host and its subdomains.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
#: Words of unwanted trade, from which the model's examples start.
UNWANTED = (
    "ads adult adverts bet bets betting bingo casino casinos dating escort escorts gambling jackpot lottery malware "
    "payday phishing pills poker porn replica roulette sex slots spam tracker viagra warez xxx"
).split()
#: Most frequent words of the pages that host names are split into.
WORDS = 50_000
#: Most frequent words of addresses that the model weighs.
FEATURES = 100_000
LONGEST = 24


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z in lower case, and the path of an address; both '' without '://'."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*).*$"
    host = F.translate(F.regexp_extract(url, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def page_words(pages: DataFrame, html: str = "html", most: int = WORDS) -> dict[str, int]:
    """The most frequent words of ASCII letters in the pages' text, with their counts."""
    text = F.lower(F.regexp_replace(f"`{html}`", r"<[^>]*>", " "))
    words = pages.select(F.explode(F.split(text, "[^a-z]+")).alias("word")).where(f"length(word) between 2 and {LONGEST}")
    return {r["word"]: r["n"] for r in words.groupBy("word").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "word").limit(most).collect()}


class WordSplitter:
    """Splits names into their likeliest words under a unigram model."""

    def __init__(self, counts: dict[str, int]) -> None:
        counts = counts | {w: max(counts.get(w, 0), 1 + sum(counts.values()) // 100_000) for w in UNWANTED}
        total = sum(counts.values())
        self.costs = {w: math.log(total / n) for w, n in counts.items()}
        self.letter = math.log(total) + 1
        self.split = lru_cache(maxsize=100_000)(self._split)

    def _split(self, name: str) -> tuple[str, ...]:
        """Cheapest words; letters that no word covers stay together as one."""
        best: list[tuple[float, int, bool]] = [(0.0, 0, True)]
        for end in range(1, len(name) + 1):
            known = [
                (best[start][0] + self.costs[name[start:end]], start, True)
                for start in range(max(0, end - LONGEST), end)
                if name[start:end] in self.costs
            ]
            best.append(min([*known, (best[end - 1][0] + self.letter, end - 1, False)]))
        words, end, rest = [], len(name), ""
        while end:
            _, start, is_word = best[end]
            if is_word:
                words += [rest, name[start:end]] if rest else [name[start:end]]
                rest = ""
            else:
                rest = name[start:end] + rest
            end = start
        return tuple(reversed([*words, rest] if rest else words))

    def features(self, host: str, path: str) -> list[str]:
        words = [w for part in re.findall("[a-z]+", host) for w in self.split(part)]
        return words + [f"/{w}" for part in re.findall("[a-z]+", path.lower()) for w in self.split(part)]


@dataclass(frozen=True)
class UrlModel:
    """Word counts for splitting hosts, and each word's weight towards blocking."""

    words: dict[str, int]
    weights: dict[str, float]
    bias: float


def _with_features(urls: DataFrame, words: dict[str, int], keep: list[str], score: Callable[[list[str]], tuple], results: dict) -> DataFrame:
    shared = urls.sparkSession.sparkContext.broadcast(words)

    def start():
        splitter = WordSplitter(shared.value)
        return lambda hosts, paths: [score(splitter.features(h, p)) for h, p in zip(hosts, paths, strict=True)]

    return map_columns(urls, ["host", "path"], keep, results, start)


def train_url_model(pages: DataFrame, url: str = "url", html: str = "html") -> UrlModel:
    """Learn words from the pages' text and weights from their addresses. The driver receives the most frequent of each."""
    words = page_words(pages, html)
    host, path = host_and_path(F.col(f"`{url}`"))
    urls = pages.select(host.alias("host"), path.alias("path")).where("host != ''")
    unwanted = frozenset(UNWANTED)

    def example(features):
        return features, not unwanted.isdisjoint(features)

    results = {"features": ("array<string>", pa.list_(pa.string())), "bad": ("boolean", pa.bool_())}
    examples = _with_features(urls, words, [], example, results)
    counts = examples.select(F.explode("features").alias("word"), "bad").groupBy("word").agg(
        F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")
    )
    top = counts.orderBy(F.desc(F.col("bad") + F.col("good")), "word").limit(FEATURES).collect()
    bad, good = sum(r["bad"] for r in top) + len(top) + 1, sum(r["good"] for r in top) + len(top) + 1
    weights = {r["word"]: math.log((r["bad"] + 1) / bad) - math.log((r["good"] + 1) / good) for r in top}
    n = examples.agg(F.count_if("bad").alias("bad"), F.count("*").alias("all")).first()
    return UrlModel(words, weights, math.log((n["bad"] + 1) / (n["all"] - n["bad"] + 1)))


def judge_urls(pages: DataFrame, model: UrlModel, url: str = "url", keep: tuple[str, ...] = ("page_id",), rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """The `keep` columns of every page with `host`, `path`, `rule`, `verdict` and the model's `score` for its address.

    The longest rule that fits decides, else the model: it blocks from a score
    (the chance that the address is unwanted) of one half. An address that is null
    or has no '://' has neither host nor path, and only the share of unwanted
    addresses speaks for it. Repeated rows are repeated; other columns are left out.
    """
    host, path = host_and_path(F.col(f"`{url}`"))
    urls = pages.select(*[F.col(f"`{c}`") for c in keep], host.alias("host"), path.alias("path"))
    weights = pages.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    def score(features):
        of, bias = weights.value
        odds = bias + sum(of.get(f, 0.0) for f in features) if features else bias
        return (1 / (1 + math.exp(-max(-700.0, min(700.0, odds)))),)

    scored = _with_features(urls, model.words, [*keep, "host", "path"], score, {"score": ("double", pa.float64())})
    scored = scored.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    own = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    return scored.select(*keep, "host", "path", "found.rule", F.coalesce("found.verdict", own).alias("verdict"), "score")
