"""Toxic documents: misspelt terms found by Levenshtein automata, weighed by their context.

Terms that mark toxic documents are learned from labelled rows and kept in a
trie. The automaton of all words within one edit of a term is intersected with
the trie and made deterministic as texts need it, so a word costs one step a
letter, whatever the number of terms. A term inside quotation marks or after a
word of reporting counts as quoted, any other as abuse; a logistic regression
over these counts gives the score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import read, stored

#: Labelled rows that terms and weights are learned from, at most: those of smallest hash, so any run takes the same ones.
SAMPLE_ROWS = 20_000
#: Shorter terms match exactly only, since most short words are one edit from another word.
FUZZY_LENGTH = 5
#: Words on each side of a term that tell whether it is quoted.
WINDOW = 6
#: Words that introduce someone else's words.
REPORTING = frozenset("said says wrote writes called quoted quote quotes word term slur insult insults reported "
                      "sagte schrieb zitat wort dit écrit mot citation dijo escribió palabra cita".split())
#: A document's terms: in abuse and quoted, each spelt right and misspelt.
COUNTS = ["abuse", "misspelt_abuse", "quoted", "misspelt_quoted"]
_COUNTED = "id long, " + ", ".join(f"{c} long" for c in COUNTS)
_QUOTES = "\"'“”„«»‘’‹›"
_TOKEN = re.compile(r"\w+")


class TermAutomaton:
    """The words within one edit of any term, as a deterministic automaton built while it reads.

    A state is a set of (trie node, edits so far). ``match`` gives 2 for a term, 1 for
    a misspelt term and 0 for other words.
    """

    def __init__(self, terms: list[str]) -> None:
        self.next: list[dict[str, int]] = [{}]
        self.longest: list[int] = [0]
        self.depth: list[int] = [0]
        self.final = [False]
        for term in terms:
            node, path = 0, [0]
            for ch in term:
                if ch not in self.next[node]:
                    self.next[node][ch] = len(self.next)
                    self.next.append({})
                    self.final.append(False)
                    self.longest.append(0)
                    self.depth.append(self.depth[node] + 1)
                node = self.next[node][ch]
                path.append(node)
            self.final[node] = True
            for n in path:  # the longest term through a node decides whether an edit is allowed there
                self.longest[n] = max(self.longest[n], len(term))
        self.states: list[frozenset[tuple[int, int]]] = []
        self.numbers: dict[frozenset[tuple[int, int]], int] = {}
        self.steps: list[dict[str, int]] = []
        self.ends: list[int] = []
        self.start = self._number(self._closed({(0, 0)}))

    def _closed(self, state: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """With the nodes reached by leaving out a letter of the term; a node reached without edits covers one reached with."""
        state |= {(child, 1) for node, edits in state if not edits and self.longest[node] >= FUZZY_LENGTH
                  for child in self.next[node].values()}
        return frozenset((n, e) for n, e in state if not (e and (n, 0) in state))

    def _number(self, state: frozenset[tuple[int, int]]) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.steps.append({})
            self.ends.append(max((2 - e for n, e in state if self.final[n] and (not e or self.depth[n] >= FUZZY_LENGTH)), default=0))
        return self.numbers[state]

    def _step(self, number: int, ch: str) -> int:
        to: set[tuple[int, int]] = set()
        for node, edits in self.states[number]:
            if ch in self.next[node]:
                to.add((self.next[node][ch], edits))
            if not edits and self.longest[node] >= FUZZY_LENGTH:
                to.add((node, 1))  # a letter too many
                to |= {(child, 1) for child in self.next[node].values()}  # another letter
        self.steps[number][ch] = found = self._number(self._closed(to))
        return found

    def match(self, word: str) -> int:
        state, steps = self.start, self.steps
        for ch in word:
            after = steps[state].get(ch)
            state = self._step(state, ch) if after is None else after
            if not self.states[state]:
                return 0
        return self.ends[state]


class _Matches(dict):
    """The best match of any word in a piece of text between spaces, remembered; emptied when it has grown large."""

    def __init__(self, terms: list[str]) -> None:
        super().__init__()
        self.automaton = TermAutomaton(terms)

    def __missing__(self, piece: str) -> int:
        if len(self) > 200_000:
            self.clear()
        found = max((self.automaton.match(w) for w in _TOKEN.findall(piece.lower())), default=0)
        self[piece] = found
        return found


def _quoted(pieces: list[str], at: int) -> bool:
    """Is the piece inside quotation marks, or does a word of reporting stand shortly before it?"""
    before, after = pieces[max(0, at - WINDOW):at], pieces[at + 1:at + 1 + WINDOW]
    opened = pieces[at][0] in _QUOTES or any(p[0] in _QUOTES and p[-1] not in _QUOTES for p in before)
    closed = pieces[at].rstrip(".,;:!?")[-1:] in _QUOTES or any(p.rstrip(".,;:!?")[-1:] in _QUOTES for p in after)
    return (opened and closed) or any(w in REPORTING for p in before for w in _TOKEN.findall(p.lower()))


def _term_counts(text: str, matches: _Matches) -> tuple[int, int, int, int]:
    """Terms in abuse, misspelt terms in abuse, quoted terms, quoted misspelt terms."""
    pieces = text.split()
    counts = [0, 0, 0, 0]
    found = np.fromiter(map(matches.__getitem__, pieces), np.int8, len(pieces))
    for at in np.flatnonzero(found):
        counts[2 * _quoted(pieces, at) + (found[at] == 1)] += 1
    return tuple(counts)


def _count_terms(terms: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches = _Matches(terms)
        for b in batches:
            counts = np.array([_term_counts(x, matches) if x else (0, 0, 0, 0) for x in b["text"].to_pylist()], np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays([b["id"], *map(pa.array, counts.T)], ["id", *COUNTS])

    return run


def learn_terms(sample: DataFrame) -> list[str]:
    """Words that mark toxic documents in a sample with columns ``id``, ``text`` and ``toxic``.

    A word counts once for each document. It is a term when at least half of its documents are toxic
    and its log-likelihood ratio is beyond what the luckiest of as many unrelated words would reach.
    """
    words = sample.select("toxic", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}_]+"), F.lit(0)))).alias("word"))
    counts = stored(words.groupBy("word").agg(F.sum("toxic").alias("t"), F.count("*").alias("n")), "toxic-words")
    share, distinct = sample.agg(F.avg("toxic")).first()[0], counts.count()
    if not share or share == 1:
        return []
    t, n = F.col("t"), F.col("n")
    ratio = 2 * (t * F.log(t / (n * share)) + F.when(n > t, (n - t) * F.log((n - t) / (n * (1 - share)))).otherwise(0))
    # Each term takes part in some toxic documents, so the sample's size bounds their number.
    found = counts.where((t > 0) & (2 * t >= n) & (ratio > 2 * np.log(distinct) + 4)).select("word").collect()
    return sorted(r.word for r in found)


def fit_weights(counts: np.ndarray, toxic: np.ndarray, n: np.ndarray) -> list[float]:
    """Weights of a logistic regression: a constant, then each count's logarithm, then whether it is above 0.

    Each row of ``counts`` stands for ``n`` documents, of which ``toxic`` are toxic.
    """
    x = np.c_[np.ones(len(counts)), np.log1p(counts), counts > 0]
    w, keep = np.zeros(x.shape[1]), np.diag([1e-6] + [0.01] * (x.shape[1] - 1))
    for _ in range(50):  # Newton steps, shortened so that they cannot overshoot
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + keep, x.T @ (toxic - n * p) - keep @ w)
        w += step * min(1, 4 / max(np.abs(step).max(), 1e-9))
    return w.tolist()


def score(weights: list[float]) -> Column:
    """The score that ``fit_weights``' result gives a row of counts."""
    constant, *others = map(F.lit, weights)
    values = [F.log1p(c) for c in COUNTS] + [(F.col(c) > 0).cast("int") for c in COUNTS]
    return 1 / (1 + F.exp(-sum((w * v for w, v in zip(others, values)), constant)))


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """A toxicity score from 0 to 1 for every document.

    ``labels`` has the id and ``toxic`` (0 or 1); rows with a null in either are left out. Terms and weights are learned from
    at most ``SAMPLE_ROWS`` labelled documents; every whole text is scored. Columns:
    the id, ``score`` and ``predicted`` (1 from 0.5 on). Null and empty texts get the
    score of a text without terms. Without usable labels every score is 0. An
    empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    chosen = (labels.select(F.col(id_column).cast("long").alias("id"), F.col("toxic").cast("int")).where("id IS NOT NULL AND toxic IN (0, 1)")
              .dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS))
    sample = stored(texts.join(F.broadcast(chosen), "id"), "toxic-sample")
    terms = learn_terms(sample)
    counted = sample.select("id", "text").mapInArrow(_count_terms(terms), _COUNTED).join(F.broadcast(sample.select("id", "toxic").distinct()), "id")
    rows = np.array(counted.groupBy(*COUNTS).agg(F.sum("toxic"), F.count("*")).collect(), float)  # no more than the sample has
    weighed = score(fit_weights(rows[:, :4], rows[:, 4], rows[:, 5])) if len(rows) and terms else F.lit(0.0)
    scored = texts.mapInArrow(_count_terms(terms), _COUNTED).withColumn("score", weighed)
    return scored.select(F.col("id").alias(id_column), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def held_out(id_column: str = "doc_id"):
    """Documents whose labels no score may learn from: a fifth, by the CRC-32 of the id as text."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fifth."""
    labels = read(spark, tables_dir, "labels").where(~held_out())
    scored = toxicity_scores(read(spark, tables_dir, "documents"), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
