"""URL judgements from list rules and, where none fits, from the words in a URL.

Names in hosts are often several words written together. A Viterbi search over word frequencies
splits them, and a multinomial naive Bayes model scores the words of host and path.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecandle.sources.tables import stage_to

#: Words that mark a site as unwanted when they stand in its host name.
UNWANTED_WORDS = (
    "adult", "ads", "bet", "bets", "betting", "bonus", "casino", "cheap", "crack", "escort", "farm", "gambling",
    "hack", "jackpot", "loan", "lottery", "nude", "pharmacy", "pills", "poker", "porn", "replica", "sex", "slots",
    "spam", "torrent", "track", "tracker", "viagra", "warez", "win", "xxx")
#: Words that join them in names without saying anything themselves.
_PLAIN_WORDS = ("best", "big", "blog", "buy", "club", "com", "example", "free", "get", "home", "live", "mail", "my",
                "net", "news", "now", "online", "org", "shop", "site", "the", "top", "web", "world", "www")
_TOKEN = re.compile(r"[^\W_]+")
_LETTERS = re.compile(r"[^\W\d_]+")
_LONGEST = 20


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for a null URL or one without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits a URL, and its verdict; null where none fits.

    A rule such as ``example.net/en/`` fits its host and all subdomains, if the URL's path starts
    with the rule's. The rules are a short list that is part of the query.
    """
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        of_host, slash, of_path = rule.partition("/")
        fits = ((host == of_host) | host.endswith("." + of_host)) & path.startswith(slash + of_path)
        name, verdict = F.when(fits, rule).otherwise(name), F.when(fits, rules[rule]).otherwise(verdict)
    return name, verdict


class Segmenter:
    """Splits names into the most likely words under a unigram model."""

    def __init__(self, counts: dict[str, int], total: int | None = None):
        """``total`` counts all words of the texts, where ``counts`` has only some of them."""
        total = max(total or 0, sum(counts.values())) + 1
        self._cost = {w: -log(n / total) for w, n in counts.items()}
        self._longest = max(map(len, counts), default=1)
        # An unknown word costs more than any known one, and more for each letter.
        self._unknown = log(total) + 2

    def split(self, name: str) -> list[str]:
        """Words of ``name``; runs of letters that no known word covers stay together."""
        if name in self._cost or name.isdigit():
            return [name]
        best = [(0.0, 0, False)]
        for end in range(1, len(name) + 1):
            options = [(best[i][0] + self._cost[name[i:end]], i, False)
                       for i in range(max(0, end - self._longest), end) if name[i:end] in self._cost]
            before, begin, unknown = best[end - 1]
            options.append((before + (2.0 if unknown else self._unknown), begin if unknown else end - 1, True))
            best.append(min(options))
        words, end = [], len(name)
        while end:
            begin = best[end][1]
            words.append(name[begin:end])
            end = begin
        return words[::-1]

    def tokens(self, host: str, path: str) -> list[str]:
        return [w for part in _TOKEN.findall(f"{host} {path}".lower()) for w in self.split(part) if not w.isdigit()]


@dataclass
class UrlModel:
    """Word frequencies for splitting names, and the log-odds of ``block`` for each word."""

    counts: dict[str, int]
    total: int
    odds: dict[str, float]
    prior: float

    def block_odds(self, host: Column, path: Column) -> Column:
        """Log-odds that a URL is unwanted; words the model doesn't know leave them as they are."""

        @F.pandas_udf("double")
        def scored(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
            segmenter = Segmenter(self.counts, self.total)
            for hosts, paths in parts:
                yield pd.Series([self.prior + sum(self.odds.get(w, 0.0) for w in segmenter.tokens(h, p))
                                 for h, p in zip(hosts, paths, strict=True)], dtype="float64")

        return scored(host, path)


def _possible_words(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Every run of 2 to 20 letters within the names of a host and path; each once in a batch."""
    for hosts, paths in parts:
        seen: set[str] = set()
        rows = []
        for host, path in zip(hosts, paths, strict=True):
            new = {run for run in _LETTERS.findall(f"{host} {path}".lower()) if run not in seen}
            seen |= new
            rows.append(list({run[i:j] for run in new for i in range(len(run)) for j in range(i + 2, min(i + _LONGEST, len(run)) + 1)}))
        yield pd.Series(rows)


def _words_in_urls(pages: DataFrame, urls: DataFrame, text_col: str) -> tuple[dict[str, int], int]:
    """How often the pages' texts hold each word that some URL could contain, and all their words."""
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    words = (pages.select(F.explode(F.regexp_extract_all(F.lower(text), F.lit(rf"\p{{L}}{{2,{_LONGEST}}}"), F.lit(0))).alias("word"))
             .groupBy("word").count())
    words, _ = stage_to(pages.sparkSession, words)
    total = words.agg(F.sum("count")).first()[0] or 0
    possible = urls.select(F.explode(F.pandas_udf(_possible_words, "array<string>")("host", "path")).alias("word")).distinct()
    found = words.join(possible, "word", "left_semi").toArrow()
    return dict(zip(found["word"].to_pylist(), found["count"].to_pylist(), strict=True)), total


def train_url_model(pages: DataFrame, url_col: str = "url", text_col: str = "html") -> UrlModel:
    """Learn words and their odds from all pages.

    Word frequencies come from the pages' texts, where words stand apart. Every word counts, however
    rare, since a clean name may hold an unwanted word by chance; only those that occur in a URL are
    brought together. A host that holds an unwanted word is an example of ``block`` and any other
    one of ``allow``; words of hosts and paths that occur with the one more than with the other
    then carry odds of their own.
    """
    host, path = url_parts(F.col(url_col))
    urls = pages.select(host.alias("host"), path.alias("path")).where("host != ''").groupBy("host", "path").count()
    counts, total = _words_in_urls(pages, urls, text_col)
    usual = max(counts.values(), default=1)
    counts |= {w: max(usual, counts.get(w, 0)) for w in (*UNWANTED_WORDS, *_PLAIN_WORDS)}

    @F.pandas_udf("array<string>")
    def tokens(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        segmenter = Segmenter(counts, total)
        for hosts, paths in parts:
            yield pd.Series([segmenter.tokens(h, p) for h, p in zip(hosts, paths, strict=True)])

    bad = F.arrays_overlap(tokens("host", F.lit("")), F.array(*map(F.lit, UNWANTED_WORDS)))
    seen = urls.select("count", bad.alias("bad"), tokens("host", "path").alias("tokens"))
    found = (seen.select("count", "bad", F.explode("tokens").alias("word")).groupBy("word")
             .agg(F.sum(F.when(F.col("bad"), F.col("count")).otherwise(0)).alias("block"), F.sum("count").alias("n"))
             .toArrow().to_pylist())
    block, allow = (sum(r["block"] for r in found), sum(r["n"] - r["block"] for r in found))
    size = len(found) + 1
    odds = {r["word"]: log((r["block"] + 1) / (block + size)) - log((r["n"] - r["block"] + 1) / (allow + size)) for r in found}
    # Listed words count as unwanted even where the pages hold no example.
    odds |= {w: max(odds.get(w, 0.0), 4.0) for w in UNWANTED_WORDS}
    return UrlModel(counts, total, odds, -2.5)


def judge_urls(pages: DataFrame, rules: dict[str, str], model: UrlModel, url_col: str = "url") -> DataFrame:
    """Add ``host, path, rule, verdict, block_odds`` to every page.

    The verdict is that of the longest fitting rule, else ``block`` if the model's odds are above
    zero and ``allow`` if not. A page without a host is allowed.
    """
    host, path = url_parts(F.col(url_col))
    parts = pages.withColumn("host", host).withColumn("path", path)
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    return (parts.withColumn("rule", rule).withColumn("__listed", verdict).withColumn("block_odds", model.block_odds(F.col("host"), F.col("path")))
            .withColumn("verdict", F.coalesce("__listed", F.when(F.col("block_odds") > 0, "block").otherwise("allow"))).drop("__listed"))
