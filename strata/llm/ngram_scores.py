"""Language-model scores by stupid backoff.

Words are counted first. A second pass sends each document's word pairs, packed in
blocks, to the bucket of the pair, where all its occurrences meet and are counted; what
they add to each document's score goes back to the document's block. A document's own
pairs are taken off the counts, so that no text vouches for itself: a pair that only
this document has backs off to the frequency of its second word. Pairs of the most
frequent words are counted beforehand, as too many documents have them to meet in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import read, stored

#: So many of the most frequent words, at most, travel as small numbers (below 2**20) whose counts every task knows. All others travel as hashes and are counted where they meet.
COMMON_WORDS = 1_000_000
#: Pairs of so many of the most frequent words are counted beforehand.
HOT_WORDS = 512
#: Factor for each step of backing off.
BACKOFF = 0.4
#: Bytes of text in a block, at most, unless one document is longer.
BLOCK_BYTES = 8 << 20
#: Words whose pairs meet in one bucket, on average.
BUCKET_WORDS = 2_000_000
#: Stands before a document's first word.
_START = 0
_SIGN = -(1 << 63)
_DOC_BITS = 23
_KEY_BITS = 40
#: Multiplying by it spreads pairs evenly over the buckets; the inverse gives the pair back.
_SPREAD = 0x9E3779B97F
_GATHER = pow(_SPREAD, -1, 1 << _KEY_BITS)
_OWN, _PAIRS, _RARE = range(3)
_SENT = "bucket int, block long, kind int, data binary"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        if b.num_rows:
            ends = np.cumsum(pc.fill_null(pc.binary_length(b["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
            cuts = [0, *(np.flatnonzero(np.diff(ends // BLOCK_BYTES)) + 1).tolist(), b.num_rows]
            yield from (b.slice(start, end - start) for start, end in zip(cuts, cuts[1:]))


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of all different words, and for each word of the texts the place of its hash and of its text."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = lists.flatten().dictionary_encode()
    different = coded.dictionary.cast(pa.binary()).to_pylist()
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, different)), ">i8").astype(np.int64) | _SIGN
    at, doc = coded.indices.to_numpy(), pc.list_parent_indices(lists).to_numpy()
    if b"" in different:  # white space at either end of a text leaves an empty word
        some = at != different.index(b"")
        at, doc = at[some], doc[some]
    return hashes, at, doc


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in _blocks(batches):
        hashes, at, _ = _words(b["text"])
        n = np.bincount(at, minlength=len(hashes))
        yield pa.RecordBatch.from_arrays([pa.array(hashes[n > 0]), pa.array(n[n > 0])], ["word", "n"])


class _Vocabulary:
    """The common words' sorted hashes, their numbers from 1 by falling frequency, and the logarithms of their counts by number."""

    def __init__(self, common: pa.Table) -> None:
        self.hashes, n = common["word"].to_numpy(), common["n"].to_numpy()
        order = np.lexsort((self.hashes, -n))
        self.numbers = np.empty(len(n), np.int32)
        self.numbers[order] = np.arange(1, len(n) + 1)
        self.logs = np.log(np.append(1, n[order]))
        self.hot = HOT_WORDS

    def pairs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, second word and text of every word pair. Words that are not common keep their hashes, which are negative."""
        hashes, at, doc = _words(texts)
        if len(self.hashes):
            place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            hashes = np.where(self.hashes[place] == hashes, self.numbers[place], hashes)
        second = hashes[at]
        first = np.append(_START, second[:-1])[:len(second)]
        first[np.flatnonzero(np.diff(doc, prepend=-1))] = _START
        return first, second, doc.astype(np.int64)

    def hot_pairs(self, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which pairs are of two of the most frequent words, and the numbers of those pairs."""
        hot = (first > _START) & (first <= self.hot) & (second > _START) & (second <= self.hot)
        return hot, first[hot] * (self.hot + 1) + second[hot]


def _count_hot_pairs(words: _Vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros((words.hot + 1) ** 2, np.int64)
        for b in _blocks(batches):
            first, second, _ = words.pairs(b["text"])
            n += np.bincount(words.hot_pairs(first, second)[1], minlength=len(n))
        pairs = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n[pairs])], ["pair", "n"])

    return run


def _pack(*columns: np.ndarray) -> bytes:
    """Columns of 64-bit numbers, compressed byte by byte of equal weight."""
    plain = np.stack([c.view(np.uint8).reshape(-1, 8).T for c in map(np.ascontiguousarray, columns)])
    return np.int64(len(columns[0])).tobytes() + pa.Codec("zstd", 1).compress(plain.tobytes(), asbytes=True)


def _unpack(data: bytes, *kinds: type) -> list[np.ndarray]:
    n = int(np.frombuffer(data[:8], np.int64)[0])
    plain = np.frombuffer(pa.Codec("zstd").decompress(data[8:], 8 * n * len(kinds), asbytes=True), np.uint8).reshape(len(kinds), 8, n)
    return [p.T.copy().view(kind).ravel() for p, kind in zip(plain, kinds)]


def _distinct(keys: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each document's different keys, sorted by key, and how often they occur in it."""
    both = np.sort(keys << _DOC_BITS | doc)
    starts = np.flatnonzero(np.diff(both, prepend=-1))
    return both[starts] >> _DOC_BITS, both[starts] & ((1 << _DOC_BITS) - 1), np.diff(starts, append=len(both))


def _send(words: _Vocabulary, hot_pairs: np.ndarray, back: float, buckets: int):
    """For each block a row with its documents and what needs no other count, and rows of word pairs for the buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for b in _blocks(batches):
            first, second, doc = words.pairs(b["text"])
            size, rows = b.num_rows, []
            lengths = np.bincount(doc, minlength=size)
            common = (first >= _START) & (second > _START)
            # All pairs of common words back off at first; where others have the pair too, the difference is added.
            logs = np.bincount(doc[common], back + words.logs[second[common]], size)
            hot, pairs = words.hot_pairs(first, second)
            pairs, at, n = _distinct(pairs, doc[hot])
            a, z = np.divmod(pairs, words.hot + 1)
            others = hot_pairs[pairs] - n
            logs += np.bincount(at, np.where(others > 0, n * (np.log(np.maximum(others, 1)) - words.logs[a] - words.logs[z] - back), 0.0), size)
            rows.append((int(block % buckets), _OWN, _pack(b["row"].fill_null(0).to_numpy(), b["row"].is_null().to_numpy(zero_copy_only=False).astype(np.int64), lengths, logs)))

            meet = common & ~hot & (first != _START)
            keys = ((first[meet] << 20 | second[meet]).astype(np.uint64) * np.uint64(_SPREAD) & np.uint64((1 << _KEY_BITS) - 1)).astype(np.int64)
            keys, at, n = _distinct(keys, doc[meet])
            edges = np.searchsorted(keys * buckets >> _KEY_BITS, np.arange(buckets + 1))
            for i in np.flatnonzero(np.diff(edges)).tolist():
                part = slice(edges[i], edges[i + 1])
                rows.append((i, _PAIRS, _pack(np.diff(keys[part], prepend=0), at[part], n[part])))

            rare = ~common
            first, second, doc = first[rare], second[rare], doc[rare]
            order = np.lexsort((doc, second, first))
            first, second, doc = first[order], second[order], doc[order]
            starts = np.flatnonzero(np.append(True, (np.diff(first) != 0) | (np.diff(second) != 0) | (np.diff(doc) != 0))[:len(doc)])
            n = np.diff(starts, append=len(doc))
            first, second, doc = first[starts], second[starts], doc[starts]
            # A pair goes to each of its rare words, as the word's own count is known only where all its pairs meet.
            a, z = first < 0, second < 0
            word, other = np.append(first[a], second[z]), np.append(second[a], first[z])
            leads, at, n = np.repeat([1, 0], [a.sum(), z.sum()]), np.append(doc[a], doc[z]), np.append(n[a], n[z])
            bucket = (word & ((1 << _KEY_BITS) - 1)) * buckets >> _KEY_BITS
            order = np.argsort(bucket, kind="stable")
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
            for i in np.flatnonzero(np.diff(edges)).tolist():
                part = order[edges[i]:edges[i + 1]]
                rows.append((i, _RARE, _pack(word[part], other[part], leads[part], at[part], n[part])))
            for i in range(0, len(rows), 500):
                bucket_, kind, data = zip(*rows[i:i + 500])
                yield pa.RecordBatch.from_arrays([pa.array(bucket_, pa.int32()), pa.array([block] * len(data), pa.int64()), pa.array(kind, pa.int32()),
                                                  pa.array(data, pa.binary())], ["bucket", "block", "kind", "data"])
            block += 1

    return run


def _sums(values: np.ndarray, changed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of ``values`` over runs that start where ``changed``, for each value."""
    starts = np.flatnonzero(changed)
    return np.repeat(np.add.reduceat(values, starts), np.diff(starts, append=len(values)))


def _pair_scores(logs: np.ndarray, back: float, keys: np.ndarray, n: np.ndarray) -> np.ndarray:
    """What each document gains on backing off by a pair of common words that others have too."""
    order = np.argsort(keys)
    others = np.empty_like(n)
    others[order] = _sums(n[order], np.diff(keys[order], prepend=-1) != 0)
    others -= n
    pairs = (keys.astype(np.uint64) * np.uint64(_GATHER) & np.uint64((1 << _KEY_BITS) - 1)).astype(np.int64)
    return np.where(others > 0, n * (np.log(np.maximum(others, 1)) - logs[pairs >> 20] - logs[pairs & 0xFFFFF] - back), 0.0)


def _rare_scores(logs: np.ndarray, back: float, word: np.ndarray, other: np.ndarray, leads: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Scores of pairs with a rare word, at that word. Of two rare words the first scores the pair if others have it, else the second."""
    order = np.lexsort((other, leads, word))
    w, o, first, n_ = word[order], other[order], leads[order] == 1, n[order]
    new_word = np.append(True, w[1:] != w[:-1])
    others = _sums(n_, new_word | np.append(True, (o[1:] != o[:-1]) | (first[1:] != first[:-1]))) - n_
    times = _sums(np.where(first, 0, n_), new_word)  # every word is the second of one pair
    known = (others > 0) & (o != _START)
    own = first == known
    log = np.where(own, np.log(times), logs[np.maximum(o, 0)])
    score = np.empty(len(n))
    score[order] = np.where(own | (o >= 0), n_ * np.where(known, np.log(np.maximum(others, 1)) - log, back + log), 0.0)
    return score


def _meet(logs: np.ndarray, back: float):
    """Counts a bucket's pairs, and returns to each block what they add to its documents."""

    def run(rows: pa.Table) -> pa.Table:
        block, kind, data = rows["block"].to_numpy(), rows["kind"].to_numpy(), rows["data"]
        out = [(int(block[i]), _OWN, data[i].as_py()) for i in np.flatnonzero(kind == _OWN)]
        for which, columns in ((_PAIRS, 3), (_RARE, 5)):
            at = np.flatnonzero(kind == which)
            if len(at):
                parts = [_unpack(data[int(i)].as_py(), *[np.int64] * columns) for i in at]
                if which == _PAIRS:
                    parts = [(np.cumsum(gaps), doc, n) for gaps, doc, n in parts]
                *keys, doc, n = map(np.concatenate, zip(*parts))
                scores = _pair_scores(logs, back, *keys, n) if which == _PAIRS else _rare_scores(logs, back, *keys, n)
                end = 0
                for i, part in zip(at, parts):
                    start, end = end, end + len(part[-1])
                    sums = np.bincount(doc[start:end], scores[start:end])
                    some = np.flatnonzero(sums)
                    if len(some):
                        out.append((int(block[i]), which, _pack(some, sums[some])))
        blocks, kinds, packed = zip(*out) if out else ((), (), ())
        return pa.table({"block": pa.array(blocks, pa.int64()), "kind": pa.array(kinds, pa.int32()), "data": pa.array(packed, pa.binary())})

    return run


def _finish(rows: pa.Table) -> pa.Table:
    """A block's documents with their numbers of words and sums of logarithms."""
    kind, data = rows["kind"].to_numpy(), rows["data"]
    ids, missing, words, logs = _unpack(data[int(np.flatnonzero(kind == _OWN)[0])].as_py(), np.int64, np.int64, np.int64, np.float64)
    for i in np.flatnonzero(kind != _OWN).tolist():
        doc, sums = _unpack(data[i].as_py(), np.int64, np.float64)
        logs[doc] += sums
    return pa.table({"row": pa.array(ids, mask=missing == 1), "words": words, "logs": logs})


def _common(counts: DataFrame) -> pa.Table:
    """Hashes and counts of the most frequent words, ``COMMON_WORDS`` at most. Words of equal count are all in it or none."""
    sizes = counts.groupBy("n").agg(F.count("*").alias("words")).toArrow().sort_by([("n", "descending")])
    fit = int(np.searchsorted(np.cumsum(sizes["words"].to_numpy()), COMMON_WORDS, "right"))
    least = sizes["n"][fit - 1].as_py() if fit else (1 << 63) - 1
    return counts.where(F.col("n") >= least).toArrow().sort_by("word")


def backoff_scores(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, words, score)``: the mean natural logarithm of each document's word scores.

    Words are lower-cased (``A-Z``) and separated by ASCII white space. Texts without words, null ones included,
    have 0 words and a null score. Rows that repeat an id, and rows with a null id, share the mean over
    all their words. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("row"), F.col(text_column).cast("string").alias("text"))
    texts = rows.select("text")
    counts = stored(texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    total = counts.agg(F.sum("n")).first()[0] or 1
    words, back = _Vocabulary(_common(counts)), float(np.log(BACKOFF / total))
    found = texts.mapInArrow(_count_hot_pairs(words), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()  # at most HOT_WORDS ** 2 rows
    hot_pairs = np.zeros((words.hot + 1) ** 2, np.int64)
    hot_pairs[found["pair"].to_numpy()] = found["n"].to_numpy()

    sent = rows.mapInArrow(_send(words, hot_pairs, back, -(-total // BUCKET_WORDS)), _SENT)
    scored = (sent.groupBy("bucket").applyInArrow(_meet(words.logs, back), "block long, kind int, data binary")
              .groupBy("block").applyInArrow(_finish, "row long, words long, logs double"))
    same_id = Window.partitionBy("row")
    sums = scored.select("row", F.sum("words").over(same_id).alias("words"), F.sum("logs").over(same_id).alias("logs"))
    return sums.select(F.col("row").alias(id_column), "words", F.when(F.col("words") > 0, F.col("logs") / F.col("words")).alias("score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How predictable every document is, given all others."""
    return backoff_scores(read(spark, tables_dir, "documents"))
