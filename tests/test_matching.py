"""As-of matching, interval overlaps, places and spellings against brute-force versions, on rows made up for these tests."""

import datetime as dt
import itertools
import random
import re
from collections import Counter, defaultdict

import pytest
from strata.operators.intervals import overlapping_pairs
from strata.operators.places import neighbours_within
from strata.operators.similarity import chained_groups


@pytest.fixture(params=[True, False], ids=["split", "merged"])
def tasks(spark, request):
    """With and without merging small tasks, so that groups are split between tasks too."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, str(not request.param).lower())
    yield request.param
    spark.conf.set(name, before)


def address_groups(rows):
    """Groups by comparing every two addresses of a town."""
    used = Counter((re.sub("[^a-z0-9 ]", "", t.lower()).strip(" "), re.sub("[^a-z0-9 ]", "", a.lower()).strip(" ")) for t, a in rows if t and a)
    used = {k: n for k, n in used.items() if not {"", "nan", "none"} & set(k)}
    shape = {}
    for town, address in used:
        words = address.split()
        name = " " + " ".join(w for w in words if not re.search(r"\d", w)) + " "
        shape[town, address] = (town, frozenset(w for w in words if re.search(r"\d", w))), {name[i:i + 3] for i in range(len(name) - 2)}
    by_number = defaultdict(list)
    for k, (number, _) in shape.items():
        by_number[number].append(k)
    group = {k: k for k in used}

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    for members in by_number.values():
        for a, b in itertools.combinations(members, 2):
            x, y = shape[a][1], shape[b][1]
            if x and y and 100 * len(x & y) >= 60 * len(x | y):
                group[root(a)] = root(b)
    members = defaultdict(list)
    for k in used:
        members[root(k)].append(k)
    return sorted((*k, used[k], min((-used[m], m[1]) for m in g)[1]) for g in members.values() if len(g) > 1 for k in g)


def test_chains_of_links(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(100)] + [(rng.randint(200, 400), rng.randint(200, 400)) for _ in range(120)] + [(7, 7)]
    least = {n: n for link in links for n in link}
    for _ in range(200):
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    got = {r.node: r.group for r in chained_groups(spark.createDataFrame(links, "node long, near long")).collect()}
    assert got == {n: g for n, g in least.items() if n != g}


def test_neighbours_across_the_date_line_and_at_a_pole(spark):
    points = [(1, 179.999, 0.0, 10.0), (1, -179.999, 0.0, 30.0), (1, 179.999, 0.0, 50.0), (1, 0.0, 90.0, 1.0), (1, 120.0, 89.9999, 2.0), (2, 0.0, 90.0, 5.0)]
    got = neighbours_within(spark.createDataFrame(points, "year int, longitude double, latitude double, price double"), ["year"], "price", 1.0)
    assert sorted((r.price, r.neighbours, r["mean"]) for r in got.collect()) == [
        (1, 1, 2), (2, 1, 1), (5, 0, None), (10, 2, 40), (30, 2, 30), (50, 2, 20)]


def test_periods_meet_once_in_any_bin_length(spark):
    rng = random.Random(9)
    day = lambda n: dt.date(2020, 1, 1) + dt.timedelta(n)
    periods = []
    for i in range(120):
        a = rng.randint(0, 900)
        periods.append((rng.choice("ab"), i % 50, day(a), rng.choice([None, day(a + rng.randint(1, 500))])))
    last = dt.date(9999, 1, 1)
    want = sorted((a[0], a[1], b[1], max(a[2], b[2]), min(a[3] or last, b[3] or last)) for a in periods for b in periods
                  if a[0] == b[0] and a[1] < b[1] and a[2] < (b[3] or last) and b[2] < (a[3] or last))
    df = spark.createDataFrame(periods, "place string, id int, valid_from date, valid_to date")
    for days in (30, 366):
        got = overlapping_pairs(df, ["place"], ["id"], bin_days=days).collect()
        assert sorted((*r[:4], r.overlap_to or last) for r in got) == want
