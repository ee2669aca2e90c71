"""Conversation trie, hard negatives and embedding dedup against brute-force versions, on rows made up for these tests."""

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import embedding_dedup, hard_negatives
from strata.llm.embedding_dedup import embedding_duplicates, table_shape
from strata.llm.prefix_trie import ordered_turns, prefix_trie, shared_openings

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
# "part" and "depth" are names that the operator uses itself.
TURNS = "conv_id long, turn long, role string, text string, part string, depth int"


def trie_by_hand(rows, family, longest):
    turns = defaultdict(list)
    for c, t, role, text, *_ in rows:
        if c is not None:
            role, text = role or "", text or ""
            tie = hashlib.sha256(f"{len(role)}:{role}{text}".encode()).digest()
            turns[c].append((t is not None, t or 0, tie, (role, text)))
    own = {c: [x[-1] for x in sorted(v)] for c, v in turns.items()}
    rebuilt, members, children = {}, defaultdict(list), defaultdict(set)
    for c, v in own.items():
        h = zlib.crc32(str(c).encode()) % (longest + 1)
        rebuilt[c] = tuple(own.get(c - c % family, [])[:h] + v[h:])
        for d in range(len(rebuilt[c]) + 1):
            members[rebuilt[c][:d]].append(c)
    for s in members:
        if s:
            children[s[:-1]].add(s)
    leaves, saved = defaultdict(int), defaultdict(int)
    for s, m in members.items():
        for d in range(len(s) + 1):
            leaves[s[:d]] += not children[s]
            saved[s[:d]] += (len(m) - 1) * len(WORDS.findall(s[-1][1])) if s else 0
    return sorted((min(m), len(s), min(members[s[:-1]]) if s else -1, len(m), len(children[s]), leaves[s], saved[s],
                   hashlib.sha256(",".join(str(c) for c in sorted(m) if len(rebuilt[c]) == len(s)).encode()).hexdigest())
                  for s, m in members.items())


@pytest.mark.parametrize("split", [True, False])
def test_trie_equals_one_built_by_hand(spark, split):
    rng = random.Random(2)
    rows = []
    for c in [*range(60), 140, 141, 143, 1002, 1003]:  # 1002 and 1003 have no lender
        same = rng.random() < 0.5
        for t in range(rng.randint(1, 6)):
            rows.append((c, t, "user" if t % 2 == 0 else "assistant", f"answer {t} \t yes" if same else f"{rng.choice('ab')} {t}", "x", 0))
    rows += [(7, 1, "user", "again", "x", 0), (7, 1, "user", "again", "x", 0), (8, None, None, None, None, None), (8, None, "", "", "", 1),
             (9, 3, "user", "", "x", 0), (None, 0, "user", "no conversation", "x", 0)]
    rows += [(20, t, "user", f"long {t}", "x", 0) for t in range(10, 400)]
    df = spark.createDataFrame(rows, TURNS).repartition(5)
    # Without merging, long conversations are split over tasks.
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", str(not split).lower())
    try:
        turns = ordered_turns(df)
        assert turns.select("part").distinct().count() > 1 or not split
        for family, longest in [(20, 3), (1, 3)]:
            got = prefix_trie(shared_openings(turns, family, longest)).fillna(-1, ["parent_conv_id"])
            assert sorted(map(tuple, got.collect())) == trie_by_hand(rows, family, longest)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def test_trie_of_no_turns(spark):
    assert prefix_trie(shared_openings(ordered_turns(spark.createDataFrame([], TURNS)), 20, 3)).count() == 0


VECTORS = "vec_id long, embedding array<float>, label int, vector int, node string"


def _vectors(rng):
    """Clusters, copies, near copies, and vectors that take no part."""
    centres = rng.standard_normal((6, 16))
    x = [centres[i % 6] + 0.9 * rng.standard_normal(16) for i in range(300)]
    x += [x[0]] * 5 + [3 * x[1]] + [x[2] + 0.02 * rng.standard_normal(16) for _ in range(40)] + [x[2 + i] + 0.3 * rng.standard_normal(16) for i in range(60)]
    rows = [(i, [float(e) for e in np.float32(v)], i % 4, i, "x") for i, v in enumerate(x)]
    n = len(rows)
    odd = [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [], [1.0] * 3]
    rows += [(n + i, v, 1, 0, None) for i, v in enumerate(odd)]
    return rows + [(n + 10, [1.0] * 16, None, 0, "x")]


@pytest.mark.parametrize("small", [True, False])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, small):
    rows = _vectors(np.random.default_rng(4))
    if small:  # many groups and blocks
        monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", 7)
        monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 50)
    df = spark.createDataFrame(rows + rows[:3], VECTORS)  # repeated rows count once
    got = hard_negatives.hard_negatives(df, F.col("vec_id") % 10 == 0, positives=3, negatives=4, share=60, scale=8)
    known = [(i, [math.floor(8 * e) for e in v], label) for i, v, label, *_ in rows
             if label is not None and v is not None and len(v) == 16 and all(e is not None and math.isfinite(e) for e in v)]
    want = []
    for i, v, label in known:
        if i % 10 == 0:
            scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in known)
            for p, j in [(-s, j) for s, j, other in scored if other == label and j != i][:3]:
                fits = [(-s, k) for s, k, other in scored if other != label and 60 * p <= -100 * s <= 100 * p][:4]
                want += [(i, j, rank, k, p, s) for rank, (s, k) in enumerate(fits, 1)]
    assert len(want) > 100
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert hard_negatives.hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_tree_bounds_save_scoring_and_stay_exact():
    rng = np.random.default_rng(1)
    anchors = np.floor(np.repeat(rng.standard_normal((4, 8)), 10, axis=0) * 1000 + rng.standard_normal((40, 8)))
    x = np.floor(rng.standard_normal((500, 8)) * 1000)
    scored = 0
    for a, at, score in hard_negatives.tree_scores(anchors, x, lambda a, low, high: high >= 2_000_000):
        assert set(np.flatnonzero(x @ anchors[a] >= 2_000_000)) <= set(at.tolist())
        assert score.tolist() == (x[at] @ anchors[a]).tolist()
        scored += len(at)
    assert scored < 0.5 * anchors.shape[0] * len(x)


@pytest.mark.parametrize("small", [True, False])
def test_embedding_duplicates_equal_brute_force(spark, monkeypatch, small):
    rows = _vectors(np.random.default_rng(6))
    if small:  # large buckets are compared part by part
        monkeypatch.setattr(embedding_dedup, "PART_ROWS", 8)
        monkeypatch.setattr(embedding_dedup, "BUCKET_ROWS", 30)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_duplicates(spark.createDataFrame(rows, VECTORS), cosine=0.9).collect()}
    known = {i: np.array(v) / np.linalg.norm(v) for i, v, *_ in rows
             if v is not None and len(v) == 16 and all(e is not None and math.isfinite(e) for e in v) and any(v)}
    near = {i: [j for j in known if j != i and known[i] @ known[j] >= 0.9] for i in known}
    links = found = 0
    for i, *_ in rows:
        if i not in known:
            assert got[i] == (0, i, True)
            continue
        assert got[i][0] <= len(near[i])  # nothing below the threshold
        links, found = links + len(near[i]), found + got[i][0]
        assert got[i][2] == (got[i][1] == i)
    assert found >= 0.99 * links > 1000
    copies = [got[i] for i in (0, *range(300, 305))]
    assert len({c[:2] for c in copies}) == 1 and copies[0][0] >= 5
    assert embedding_duplicates(spark.createDataFrame([], VECTORS)).count() == 0


@pytest.mark.parametrize("parts", [2048, 2])
def test_embedding_groups_hold_every_link(spark, monkeypatch, parts):
    monkeypatch.setattr(embedding_dedup, "PART_ROWS", parts)
    # One bucket for all, so that no other one makes up for a lost link.
    monkeypatch.setattr(embedding_dedup, "WIDTH", 1e6)
    monkeypatch.setattr(embedding_dedup, "table_shape", lambda n, cosine: (1, 1))
    # Fans of directions 20 degrees apart, in an order where a vector's neighbours may all come later or earlier.
    rows = []
    for fan, order in enumerate(itertools.permutations(range(4))):
        for place, step in enumerate(order):
            vector = [0.0] * 48
            vector[2 * fan], vector[2 * fan + 1] = math.cos(math.radians(20 * step)), math.sin(math.radians(20 * step))
            rows.append((10 * fan + place, vector, 0, 0, "x"))
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_duplicates(spark.createDataFrame(rows, VECTORS), cosine=0.9).collect()}
    assert got == {10 * fan + place: (1 if step in (0, 3) else 2, 10 * fan)
                   for fan, order in enumerate(itertools.permutations(range(4))) for place, step in enumerate(order)}


def test_a_cosine_at_the_very_threshold_links(spark):
    rows = [(1, [3.0, 1.0, 0.0], 0, 0, "x"), (2, [3.0, 0.0, 1.0], 0, 0, "x"), (3, [0.0, -1.0, 3e-9], 0, 0, "x")]  # 9 / 10 between the first two
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_duplicates(spark.createDataFrame(rows, VECTORS), cosine=0.9).collect()}
    assert got == {1: (1, 1), 2: (1, 1), 3: (0, 3)}


def test_more_vectors_take_more_projections():
    shapes = [table_shape(n, 0.9) for n in (0, 10_000, 10 ** 7, 10 ** 9)]
    assert shapes == sorted(shapes) and shapes[0] == shapes[1] and shapes[2][0] < shapes[3][0]
