"""Corpus operators against brute-force versions, on small rows made up for these tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.components import components
from strata.llm.exact_dedup import exact_duplicates, golomb_decode, golomb_encode
from strata.llm.line_dedup import drop_repeated_passages
from strata.llm.ngram_scores import backoff_scores
from strata.llm.packing import complete_bins, pack_documents
from strata.llm.simhash import covering_masks, near_duplicates
from strata.llm.source_mixing import mix_sources, repeating_weights
from strata.llm.tokens import TextEncoder
from strata.llm.toxicity import TermAutomaton, toxicity_scores
from strata.llm.url_filter import PAGE_RULES, Segmenter, filter_urls
from strata.llm.vector_search import nearest

SCHEMA = "doc_id long, text string, lang string, source string, id string, n int"
WORDS = "the river runs past old stone mills where children fish for trout in early spring light".split()


def _texts() -> list[tuple]:
    rng = random.Random(3)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 60))) for _ in range(40)]
    texts += [texts[0], texts[0].replace(" ", " \n\t", 3), texts[1] + " brook", texts[2].upper(), "", None, None, " ", "a", "a b",
              " ".join(rng.choices(WORDS, k=6000))]
    # "id" and "n" are names that operators use themselves.
    return [(i, t, "en", [None, "web", "books"][i % 3], "x", i) for i, t in enumerate(texts)] + [(None, "no id", "en", "web", "x", 0), (3, texts[3], "en", "web", "x", 0)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_texts(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _groups(ids, linked):
    parent = {i: i for i in ids}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    return {i: root(i) for i in ids}


def test_exact_duplicates(docs, none):
    norm = {r[0]: re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "") for r in _texts()}
    got = exact_duplicates(docs).collect()
    assert len(got) == len(_texts())
    for r in got:
        assert r.text_sha256 == hashlib.sha256(norm[r.doc_id].encode()).hexdigest()
        if r.doc_id is None:
            assert r.kept and r.group_size == 1
        else:
            same = [x[0] for x in _texts() if x[0] is not None and norm[x[0]] == norm[r.doc_id]]
            assert (r.keep_id, r.group_size, r.kept) == (min(same), len(same), min(same) == r.doc_id)
    assert exact_duplicates(none).count() == 0


def test_golomb_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 1000):
        values = np.unique(rng.integers(1 << 45, (1 << 45) + (1 << 30), n))
        k, code = golomb_encode(values, 1 << 45, 30)
        assert (golomb_decode(code, len(values), k, 1 << 45) == values).all()
        assert len(code) <= 5 * len(values) + 2


def _simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_near_duplicates(docs, none):
    prints = {r[0]: _simhash(r[1]) for r in _texts() if r[0] is not None}
    want = _groups(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    for r in near_duplicates(docs).where("doc_id IS NOT NULL").collect():
        assert (int(r.fingerprint, 16), r.component_id) == (prints[r.doc_id], want[r.doc_id])
    assert near_duplicates(none).count() == 0


def test_covering_masks_miss_no_pair():
    rng = random.Random(5)
    for turn in (0, 1):
        masks = covering_masks(3, turn)
        for _ in range(3000):
            differing = sum(1 << b for b in rng.sample(range(64), 3))
            assert any(not m & differing for m in masks)


def test_large_buckets_are_covered_again(spark, monkeypatch):
    from strata.llm import simhash
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 5)
    rng = random.Random(2)
    prints = sorted({sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) & 0x7FFFFFFFFFFFFFFF for _ in range(150)})
    want = _groups(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "print long"), 3)
    got = {r.node: r.component for r in components(links).collect()}
    assert {p: got.get(p, p) for p in prints} == want


def test_components_of_a_long_chain(spark):
    order = random.Random(1).sample(range(200), 200)
    links = spark.createDataFrame(list(zip(order, order[1:])), "node long, near long").repartition(8)
    assert {r.component for r in components(links).collect()} == {0}


def test_mixing_meets_targets(spark, docs, none):
    rng = random.Random(4)
    rows = [(i, " ".join(["w"] * rng.randint(0, 80)), "s%d" % (i % 4) if i % 5 else None) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(df, repeating_weights(df, [5, 2, 1])).collect()
    words = sum(r.size for r in got)
    targets = {r.source: (r.target, r.source_size) for r in got}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * words)
    for source, (target, size) in targets.items():
        assert target <= 2 * size + 1e-6
        assert abs(sum(r.copies * r.size for r in got if r.source == source) - target) <= 80
    assert {r.copies for r in got} <= {0, 1, 2}
    again = mix_sources(df.repartition(5), repeating_weights(df, [5, 2, 1])).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    assert mix_sources(docs, repeating_weights(docs, [5, 2, 1])).count() == docs.count()
    assert mix_sources(none, repeating_weights(none, [1])).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encode_like_whole_texts(name):
    path = str(Path(os.environ["TOKENIZER_DIR"]) / name)
    encode, whole, rng = TextEncoder(path), Tokenizer.from_file(path), random.Random(1)
    parts = [" ", "  ", "\n", "a", "B", "é", "1", ",", ".", "'s", "\t", "\xa0", "ß", "!?", "日本", "ing", "<|endoftext|>"]
    for text in ["", *("".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(4000))]:
        assert encode(text) == np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), repr(text)


def test_packing(docs, none):
    file = str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")
    whole, texts = Tokenizer.from_file(file), {r[0]: r[1] for r in _texts()}
    rows = pack_documents(docs, file, 1, room=256).collect()
    sequences, pieces = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, {})[r.piece] = r
    for places in sequences.values():
        places.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and places[0][0] == 0 and sum(places[-1]) <= 256
    for doc, own in pieces.items():
        ids = b"".join(own[i].token_ids for i in range(len(own)))
        assert list(np.frombuffer(ids, "<u4")) == whole.encode(texts[doc] or "", add_special_tokens=False).ids + [1]
    assert len(sequences) <= -(-sum(r.length for r in rows) // 256) + 1
    assert pack_documents(none, file, 1).count() == 0


def test_bin_completion_beats_best_fit():
    lengths = [6, 5, 5, 4, 4, 3, 3]  # longest first leaves a fourth sequence for these
    packed = complete_bins([x * 10 for x in lengths], 100)
    assert len(packed) == 3 and sorted(sum(packed, [])) == sorted(x * 10 for x in lengths)


def _fewest(lengths: list[int], room: int) -> int:
    """The least number of sequences, by trying every place for every length."""
    def place(rest, free):
        if not rest:
            return len(free)
        options = {f: i for i, f in enumerate(free) if f >= rest[0]}.items()
        return min([place(rest[1:], [*free[:i], f - rest[0], *free[i + 1:]]) for f, i in options] + [place(rest[1:], [*free, room - rest[0]])])
    return place(lengths, [])


def test_bin_completion_finds_the_fewest_sequences():
    rng = random.Random(4)
    for _ in range(60):
        lengths = [rng.randint(1, 12) for _ in range(rng.randint(0, 8))]
        packed = complete_bins(lengths, 12)
        assert len(packed) == _fewest(lengths, 12) and sorted(sum(packed, [])) == sorted(lengths) and all(sum(p) <= 12 for p in packed), lengths


def test_repeated_passages_go(spark, none):
    passage = " ".join(WORDS * 4)
    rows = [(1, f"one\n{passage}\ntwo"), (2, f"three\nfour\n{passage}"), (3, passage), (4, "one"), (5, "one"), (6, None), (7, ""), (None, passage)]
    got = {r.doc_id: (r.text, r.removed_lines) for r in drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("three\nfour", 1), 3: ("", 1), 4: ("one", 0), 5: ("one", 0), 6: (None, 0), 7: ("", 0), None: (passage, 0)}
    many = "\n".join(f"line {i} of a longer passage" for i in range(40))
    got = drop_repeated_passages(spark.createDataFrame([(1, "x\n" + many), (2, "a\nb\nc\n" + many)], "doc_id long, text string")).collect()
    assert {r.doc_id: r.removed_lines > 20 for r in got} == {1: False, 2: True}
    assert drop_repeated_passages(none).count() == 0


def test_repeated_runs_of_short_lines_go_whole(spark):
    rng = random.Random(7)
    line = lambda: " ".join(rng.choices(WORDS, k=rng.randint(1, 30)))
    passages = [[line() for _ in range(rng.randint(2, 7))] for _ in range(12)] + [["again and again"] * 40]
    texts = [[x for _ in range(4) for x in (line(), *rng.choice(passages))] for _ in range(30)]
    seen, want = {}, {}
    for doc, lines in enumerate(texts):
        gone = set()
        for at in range(len(lines)):
            for end in range(at + 1, len(lines) + 1):
                run = tuple(lines[at:end])
                if sum(x.count(" ") + 1 for x in run) >= 50:
                    first = seen.setdefault(run, (doc, at))
                    if first[0] != doc or at >= first[1] + len(run):
                        gone.update(range(at, end))
        want[doc] = "\n".join(x for i, x in enumerate(lines) if i not in gone)
    df = spark.createDataFrame([(i, "\n".join(x)) for i, x in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in drop_repeated_passages(df).collect()} == want


def test_backoff_scores(spark, docs, none):
    rows = [(1, "a b a b"), (2, "A b c"), (3, None)]
    got = {r.doc_id: r for r in backoff_scores(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    once = {"a": 3, "b": 3, "c": 1}
    back = lambda w: np.log(0.4 * once[w] / 7)
    assert got[1].words == 4 and got[1].score == pytest.approx((back("a") + 2 * np.log(1 / 3) + back("a")) / 4)
    assert got[2].score == pytest.approx((back("a") + np.log(2 / 3) + back("c")) / 3)
    assert (got[3].words, got[3].score) == (0, None)
    assert backoff_scores(docs).count() == docs.count() and backoff_scores(none).count() == 0


@pytest.mark.parametrize("common_words", [1_000_000, 3, 0])
def test_rare_words_keep_their_own_counts(spark, monkeypatch, common_words):
    from strata.llm import ngram_scores
    monkeypatch.setattr(ngram_scores, "COMMON_WORDS", common_words, raising=False)
    rows = [(1, "brook trout"), (2, "brook trout mill"), (3, "trout stone"), (4, "mill")]
    many = 4_000_000  # next to so many words, each of the others is less than a millionth
    df = spark.createDataFrame(rows, "doc_id long, text string").union(spark.range(5, 6).select("id", F.repeat(F.lit("a "), many)))
    got = {r.doc_id: r for r in backoff_scores(df).collect()}
    back = lambda n: np.log(0.4 * n / (many + 8))
    want = {1: [back(2), np.log(1 / 2)], 2: [back(2), np.log(1 / 2), back(2)], 3: [back(3), back(1)], 4: [back(2)], 5: [back(many)]}
    for doc, scores in want.items():
        assert got[doc].score == pytest.approx(np.mean(scores)), doc


@pytest.mark.parametrize("common_words, hot_words", [(1_000_000, 512), (1_000_000, 2), (9, 4), (0, 4)])
def test_scores_do_not_depend_on_where_pairs_are_counted(spark, monkeypatch, common_words, hot_words):
    from strata.llm import ngram_scores
    for name, value in (("COMMON_WORDS", common_words), ("HOT_WORDS", hot_words), ("BUCKET_WORDS", 100)):
        monkeypatch.setattr(ngram_scores, name, value)
    rng = random.Random(4)
    texts = [" ".join(rng.choices(WORDS, [1 / (i + 1) ** 2 for i in range(len(WORDS))], k=rng.randint(0, 25))) for _ in range(60)]
    texts += [" The\n river\tÉté ", "été The été", "only here only here", "", None, " "]
    found = [(t or "").encode().lower().split() for t in texts]
    pairs = [Counter(zip([None, *f], f)) for f in found]
    once, everywhere = Counter(w for f in found for w in f), sum(pairs, Counter())

    def score(own):
        logs = [n * (np.log((everywhere[a, b] - n) / once[a]) if a and everywhere[a, b] > n else np.log(0.4 * once[b] / once.total())) for (a, b), n in own.items()]
        return sum(logs) / own.total() if own else None

    got = {r.doc_id: r for r in backoff_scores(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)).collect()}
    assert [got[i].words for i in range(len(texts))] == list(map(len, found))
    assert [got[i].score for i in range(len(texts))] == [s if s is None else pytest.approx(s) for s in map(score, pairs)]


def test_pairs_travel_in_few_rows(spark):
    """Otherwise memory and time go into rows of one word pair each."""
    from strata.llm import ngram_scores
    words = ngram_scores._Vocabulary(pa.table({"word": pa.array([], pa.int64()), "n": pa.array([], pa.int64())}))
    df = spark.createDataFrame([(i, " ".join(f"w{i}x{j}" for j in range(500))) for i in range(40)], "row long, text string").coalesce(1)
    rows = df.mapInArrow(ngram_scores._send(words, np.zeros((words.hot + 1) ** 2, np.int64), -1.0, 4), ngram_scores._SENT).collect()
    assert len(rows) == 5


def test_automaton_matches_words_within_one_edit():
    terms, rng = ["rotten", "fool", "foolish"], random.Random(1)
    near = lambda a, b: any(a == x for i in range(len(b) + 1) for x in [b, b[:i] + b[i + 1:], *(b[:i] + c + b[j:] for c in "abfhilnorstex" for j in (i, i + 1))])
    automaton = TermAutomaton(terms)
    for _ in range(3000):
        word = list(rng.choice(terms))
        for _ in range(rng.randint(0, 2)):
            i = rng.randrange(len(word))
            word[i:i + rng.randint(0, 1)] = rng.choice(["", "x", "o", "e"])
        word = "".join(word)
        want = 2 if word in terms else int(any(near(word, t) for t in terms if len(t) >= 5))
        assert automaton.match(word) == want, word


def test_toxicity_is_learned(spark, docs, none):
    rng = random.Random(6)  # made-up texts; "gribble" and "snorfle" stand for insults
    rows = [(i, " ".join([*rng.choices(WORDS, k=20), *(rng.sample(["gribble", "snorfle"], 1) if i % 4 == 0 else [])]), int(i % 4 == 0)) for i in range(800)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    new = spark.createDataFrame([(1, "you gribble"), (2, "you gribbel gribblle"), (3, "old stone mills"), (4, None)], "doc_id long, text string").union(df.select("doc_id", "text"))
    got = {r.doc_id: r for r in toxicity_scores(df, df.select("doc_id", "toxic")).collect()}
    assert all(got[i].predicted == toxic for i, _, toxic in rows)
    assert toxicity_scores(new, df.select("doc_id", "toxic")).count() == 804
    many = spark.createDataFrame([(900 + n, "gribble " * n) for n in (1, 3, 100)], "doc_id long, text string")
    counted = toxicity_scores(many.union(df.select("doc_id", "text")), df.select("doc_id", "toxic")).where("doc_id > 900").collect()
    by_count = {r.doc_id - 900: r.score for r in counted}
    assert by_count[1] < by_count[3] < by_count[100] <= 1
    assert {r.score for r in toxicity_scores(docs, df.select("doc_id", "toxic").limit(0)).collect()} == {0.0}
    assert toxicity_scores(none, df.select("doc_id", "toxic")).count() == 0


def test_url_rules_and_words(spark):
    assert Segmenter({"free": 9, "casino": 5, "bets": 4, "in": 50}).split("freecasinobets") == ["free", "casino", "bets"]
    urls = ["http://a.example.com/en/1", "http://WWW.example.com/en/1?x", "http://x.net/es/2", "http://free-casino.org/a", "http://freecasino.org/b",
            "http://quiet.org/c", "http://mills.org/c", "http://stone.org/c", "no url", None, "http://com", "http://com/"]
    more = [f"http://{host}.org/{i}" for i in range(200) for host in ("free-casino", "quiet", "mills", "stone")]
    pages = spark.createDataFrame(list(enumerate(urls + more)), "page_id long, url string")
    words = spark.createDataFrame([("free", 5), ("quiet", 5), ("mills", 5), ("stone", 5)], "word string, count long")
    got = {r.page_id: r for r in filter_urls(pages, words, PAGE_RULES).collect()}
    assert [got[i].rule for i in (0, 1, 2, 3, 10, 11)] == ["example.com/en/", "www.example.com/en/", "net/es/", None, None, "com/"]
    assert [got[i].verdict for i in range(8)] == ["block", "allow", "block", "block", "block", "allow", "allow", "allow"]
    assert (got[1].host, got[1].path, got[9].host, got[9].path, got[8].path) == ("www.example.com", "/en/1", "", "", "")
    assert filter_urls(pages.limit(0), words, PAGE_RULES).count() == 0


def test_nearest_neighbours(spark, monkeypatch):
    from strata.llm import vector_search
    monkeypatch.setattr(vector_search, "PART_ROWS", 100)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(12, 16))[rng.integers(0, 12, 900)] + 0.3 * rng.normal(size=(900, 16))
    x[100:160] = x[100]  # one vector many times
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [None] * 16)]
    got = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=20).collect()
    near = {}
    for r in sorted(got, key=lambda r: (r.query_id, r["rank"])):
        near.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 900, 20):
        want = sorted((i for i in range(900) if i != q), key=lambda i: (-round(float(x[i] @ x[q]), 9), i))[:20]
        hits += len(set(want) & set(near[q]))
        assert len(near[q]) == 20
    assert hits >= 0.9 * 20 * 45 and set(near) == set(range(0, 900, 20))
    assert nearest(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).count() == 0


def test_neighbours_are_found_among_many_parts(spark, monkeypatch):
    from strata.llm import vector_search
    monkeypatch.setattr(vector_search, "PART_ROWS", 40)
    x = np.random.default_rng(8).normal(size=(4000, 12))  # no clusters: neighbours are spread over many of the 100 parts
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {(r.query_id, r.vec_id) for r in nearest(df, F.col("vec_id") % 20 == 0, k=20).collect()}
    near = x[::20] @ x.T
    near[np.arange(200), np.arange(0, 4000, 20)] = -np.inf
    want = {(20 * q, int(i)) for q, row in enumerate(np.argsort(-near, axis=1)[:, :20]) for i in row}
    assert len(got & want) >= 0.9 * len(want)


def test_candidates_do_not_multiply_with_the_parts_searched(spark, monkeypatch):
    from strata.llm import vector_search
    monkeypatch.setattr(vector_search, "GROUP_BYTES", 8 * 6 * 40)  # about 40 queries a group
    x = np.random.default_rng(2).normal(size=(3000, 6))
    points = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "node long, vector array<double>")
    for parts, searched in ((3, 3), (150, 150), (150, 70)):
        routes = spark.createDataFrame([(i, i % 20 == 0, [(i + j) % parts for j in range(searched if i % 20 == 0 else 1)]) for i in range(3000)],
                                       "routed long, searches boolean, parts array<int>")
        found = {}
        for r in vector_search.search_parts(points, routes, 6, 5).collect():
            found.setdefault(r["query"], []).append((-r.score, r.node))
        assert len(found) == 150 and max(map(len, found.values())) <= 5 * vector_search.SHARES
        for q, near in found.items():
            within = [i for i in range(3000) if (i - q) % parts < searched]
            assert [i for _, i in sorted(near)[:5]] == sorted(within, key=lambda i: -float(x[i] @ x[q]))[:5]


def test_urls_with_unwanted_names_are_blocked(spark):
    """Made-up hosts: few of many URLs name an unwanted topic, some only in a run-together name."""
    hosts = [f"{a}{b}.example.net" for a in ("river", "stone", "garden", "school") for b in ("house", "news", "club")]
    rows = [(i, f"https://{hosts[i % 12]}/en/{i}") for i in range(600)]
    rows += [(600 + i, f"https://m.{name}.example.net/en/{i}") for i, name in enumerate(["casinowin", "casino-win", "adult-x", "bestpills"] * 2)]
    words = spark.createDataFrame([(w, 50) for w in "river stone garden school house news club win best example net en".split()], "word string, count long")
    got = {r.page_id: (r.verdict, r.score) for r in filter_urls(spark.createDataFrame(rows, "page_id long, url string"), words, {}).collect()}
    assert {i for i, (verdict, _) in got.items() if verdict == "block"} == set(range(600, 608))
    assert all((verdict == "block") == (score > 0) for verdict, score in got.values())


def test_neighbours_of_equal_score_go_by_id(spark):
    rows = [(0, [1.0, 0.0, 0.0])] + [(i, [1.0, float(i), float(-i)]) for i in range(200, 0, -1)]
    got = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, k=20).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(i, 1.0) for i in range(1, 21)]
