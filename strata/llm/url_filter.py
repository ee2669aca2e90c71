"""URL filtering: rules first, then word segmentation and naive Bayes for the rest.

Host names run words together, so a filter that only splits at dots and hyphens
sees a new word in each. Here the most probable split into known words is found by
dynamic programming over unigram frequencies (Viterbi), and a multinomial naive
Bayes model scores the words of host and path. It is trained on the URLs
themselves: those whose words, once split, name an unwanted topic are examples of
what to block, all others of what to allow, so it also learns the words that go
with such topics.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import read, stored

#: A word is known from this share of all words on, so there can be at most a million known words.
WORD_SHARE = 1e-6
LONGEST_WORD = 24
#: Tokens are counted by hash into this many places, which bounds the model at any input size.
PLACES = 1 << 16
#: Added to each token's count in either class, so that none is impossible.
SMOOTHING = 0.1
#: Words that name what most corpora leave out: adult content, gambling, pharmacy spam, pirated software, advertising and link farms.
UNWANTED = ("adult", "porn", "sex", "xxx", "casino", "poker", "bet", "bets", "betting", "slots", "pills", "viagra", "pharmacy", "warez", "torrent", "ads", "spam")
_LETTERS = re.compile(r"[^\W\d_]+")


class Segmenter:
    """Splits run-together letters into the most probable words."""

    def __init__(self, counts: dict[str, int]) -> None:
        total = sum(counts.values()) or 1
        self.cost = {w: -log(c / total) for w, c in counts.items()}
        self.unknown = log(total) + 2  # a letter more in an unknown word costs more than any known word
        self.seen: dict[str, list[str]] = {}

    def split(self, name: str) -> list[str]:
        if name in self.seen:
            return self.seen[name]
        best, cut = [0.0], [0]
        for end in range(1, len(name) + 1):
            options = [(best[end - 1] + self.unknown, end - 1)]
            for start in range(max(0, end - LONGEST_WORD), end):
                cost = self.cost.get(name[start:end])
                if cost is not None:
                    options.append((best[start] + cost, start))
            cost, start = min(options)
            best.append(cost)
            cut.append(start)
        words, end = [], len(name)
        while end:
            words.append(name[cut[end]:end])
            end = cut[end]
        if len(self.seen) > 200_000:
            self.seen.clear()
        self.seen[name] = words[::-1]
        return self.seen[name]

    def tokens(self, host: str, path: str) -> list[str]:
        """Words of the host, marked as such, and of the path."""
        return [f"{mark}{w}" for mark, text in (("@", host), ("/", path.lower())) for run in _LETTERS.findall(text) for w in self.split(run)]


def _places(tokens: list[str]) -> list[int]:
    return [zlib.crc32(t.encode()) % PLACES for t in tokens]


def _count_tokens(words: dict[str, int], unwanted: frozenset[str]):
    """How often each token occurs in URLs to allow (0) and to block (1); place -1 counts the URLs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter, counts = Segmenter(words), np.zeros((2, PLACES + 1), np.int64)
        for b in batches:
            for host, path in zip(b["host"].to_pylist(), b["path"].to_pylist()):
                tokens = segmenter.tokens(host, path)
                kind = int(not unwanted.isdisjoint(t[1:] for t in tokens))
                np.add.at(counts[kind], [*_places(tokens), -1], 1)
        kind, place = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(kind), pa.array(place), pa.array(counts[kind, place])], ["kind", "place", "n"])

    return run


def _score(words: dict[str, int], weight: np.ndarray, prior: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(words)
        for b in batches:
            scores = [prior + float(weight[_places(segmenter.tokens(h, p))].sum()) for h, p in zip(b["host"].to_pylist(), b["path"].to_pylist())]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(scores, pa.float64())], [*b.schema.names, "score"])

    return run


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (``A-Z`` lower-cased) and path. Both are empty without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.expr("substring({0}, locate('://', {0}) + 3)".format("url"))).otherwise("")
    host = F.regexp_extract(rest, r"(?s)\A[^/?#]*", 0)
    path = F.regexp_extract(rest, r"(?s)\A[^/?#]*([^?#]*)", 1)
    return (F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit("")), F.coalesce(path, F.lit("")))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits: its host or a subdomain of it, and a path that starts with the rule's."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, start = rule.partition("/")
        same = (host == name) | F.endswith(host, F.lit("." + name))
        fits = F.when(same & F.startswith(path, F.lit("/" + start)), F.lit(rule)).otherwise(fits)
    return fits


def filter_urls(pages: DataFrame, words: DataFrame, rules: dict[str, str], unwanted: tuple[str, ...] = UNWANTED, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """A verdict, ``allow`` or ``block``, for every URL.

    ``rules`` maps ``host/path`` to a verdict. ``words`` has ``word`` and ``count``, the
    vocabulary for splitting names; ``unwanted`` are always part of it. URLs without a rule are blocked when their words
    are likelier in URLs with an unwanted word than in others, and allowed when no URL has one. Columns: the id, ``host``, ``path``, ``rule`` (or null), ``verdict`` and ``score`` (log odds
    of block, null where a rule decides). Null URLs and URLs without ``://`` have empty parts.
    """
    url = pages.select(F.col(id_column).alias("id"), F.col(url_column).cast("string").alias("url"))
    host, path = url_parts(F.col("url"))
    parts = url.select("id", host.alias("host"), path.alias("path"))
    rule = longest_rule(F.col("host"), F.col("path"), rules)
    verdict = F.element_at(F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]), F.col("rule")) if rules else F.lit(None).cast("string")
    judged = stored(parts.withColumn("rule", rule).withColumn("verdict", F.when(F.col("rule").isNotNull(), verdict)), "urls")

    known = words.groupBy("word").agg(F.sum("count").alias("count")).where(F.length("word") <= LONGEST_WORD)
    known = stored(known, "url-words")
    total = known.agg(F.sum("count")).first()[0] or 0
    least = max(1, total * WORD_SHARE)
    vocabulary = {r.word: r["count"] for r in known.where(F.col("count") >= least).collect()}
    for word in unwanted:
        vocabulary.setdefault(word, int(least))

    counts = np.zeros((2, PLACES + 1))
    for r in (judged.select("host", "path").mapInArrow(_count_tokens(vocabulary, frozenset(unwanted)), "kind long, place long, n long")
              .groupBy("kind", "place").agg(F.sum("n").alias("n")).collect()):
        counts[r.kind, r.place] = r.n
    urls, counts = counts[:, -1], counts[:, :-1]
    if urls.all():
        # Only tokens that occur share the smoothing: the rest would drown the few URLs to block.
        occurs = counts.any(0)
        chance = (counts + SMOOTHING) / (counts.sum(1, keepdims=True) + SMOOTHING * occurs.sum())
        weight, prior = np.where(occurs, np.log(chance[1] / chance[0]), 0.0), log(urls[1] / urls[0])
    else:
        weight, prior = np.zeros(PLACES), -1.0

    scored = judged.where("rule IS NULL").mapInArrow(_score(vocabulary, weight, prior), "id long, host string, path string, rule string, verdict string, score double")
    scored = scored.withColumn("verdict", F.when(F.col("score") > 0, "block").otherwise("allow"))
    return judged.where("rule IS NOT NULL").withColumn("score", F.lit(None).cast("double")).union(scored).withColumnRenamed("id", id_column)


def title_words(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """``(word, count)`` of the words in page titles."""
    title = F.lower(F.regexp_extract(F.col(html_column), r"(?is)<title>([^<]*)", 1))
    return (pages.select(F.explode(F.regexp_extract_all(title, F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
            .groupBy("word").agg(F.count("*").alias("count")))


#: Host and path that a URL must lie under, and what then happens to it.
PAGE_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL judged, with the pages' own titles as vocabulary."""
    pages = read(spark, tables_dir, "pages")
    return filter_urls(pages, title_words(pages), PAGE_RULES)
