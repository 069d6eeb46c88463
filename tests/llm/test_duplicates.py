"""Exact and near duplicates against brute force."""

import hashlib
import re

import numpy as np
import pytest

from tests.llm import plain
from tickerlake.llm import exact_duplicates as exact
from tickerlake.llm.components import components
from tickerlake.llm.near_duplicates import alike, band_minima, links, near_duplicates, shingles
from tickerlake.llm.queries import run_exact_duplicates, run_near_duplicates
from tickerlake.sources.tables import read_table

SCHEMA = "doc_id long, text string, key string, component_id long"


def expected_exact(rows):
    found = {}
    for i, t in rows:
        found.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i is None, i))
    return sorted(((i, min(g)[2], len(g), (-len(t or ""), i) == (min(g)[0], min(g)[2]), hashlib.sha256(k.encode()).hexdigest()) for i, t in rows for k in [re.sub(r"[\x20\x09-\x0D]", "", t or "")] for g in [found[k]]), key=str)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_exact_duplicates_of_documents(spark, request, folder):
    data = request.getfixturevalue(folder)
    rows = [tuple(r) for r in read_table(spark, data, "documents").select("doc_id", "text").collect()]
    assert sorted((tuple(r) for r in run_exact_duplicates(spark, data).collect()), key=str) == expected_exact(rows)


@pytest.mark.parametrize("key_bits", [64, 2])
def test_exact_duplicates_with_long_chains_and_small_buckets(spark, key_bits):
    rows = [(i, f"text {i % 40}" + " " * (i % 7), "k", 0) for i in range(300)] + [(None, None, None, None), (901, "", None, None), (901, " \n", None, None), (902, "x " * 100_000, "", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = exact.exact_duplicates(docs, bucket_bytes=20, key_bits=key_bits).collect()
    assert sorted(map(tuple, got), key=str) == expected_exact([r[:2] for r in rows])


def test_directory_splits_only_full_buckets():
    sizes = np.array([9, 9, 1, 1, 1, 1, 1, 1])
    assert exact.directory(sizes, 10).tolist() == [0, 1, 2, 2, 4, 4, 4, 4]
    assert exact.directory(sizes, 1000).tolist() == [0] * 8


def test_near_duplicates_of_documents(spark, sf001):
    rows = [tuple(r) for r in read_table(spark, sf001, "documents").select("doc_id", "text").collect()]
    got = {r.doc_id: r for r in run_near_duplicates(spark, sf001).collect()}
    expected = plain.groups(rows, 3, 85)
    assert {i: r.component_id for i, r in got.items()} == expected
    assert all(r.kept == (r.component_id == i) and r.n_shingles == len(plain.shingle_set(t, 3)) for i, t in rows for r in [got[i]])


def test_near_duplicates_in_a_group_of_differing_copies(spark, monkeypatch):
    random, rows = np.random.RandomState(3), []
    base = [f"w{i}" for i in range(200)]
    for i in range(150):
        rate = random.uniform(0, 0.06)
        rows.append((i, " ".join(f"n{random.randint(10**6)}" if random.rand() < rate else w for w in base), None, None))
    rows += [(500, None, None, None), (501, "", None, None), (502, "One", "a", 1), (503, " oNE\n", "b", 2), (504, "one two", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    expected = plain.groups([r[:2] for r in rows], 5, 80)
    assert len(set(expected.values())) > 5
    for sets in (2048, 40):  # one block, then several that meet each other
        monkeypatch.setattr("tickerlake.llm.near_duplicates.BLOCK_SETS", sets)
        assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == expected


def test_near_duplicates_among_texts_with_a_common_part(spark):
    """Pairs are found although most texts that share keys with them are no duplicates."""
    common, rows = [f"c{i}" for i in range(125)], []
    for i in range(1500):
        own = common + [f"t{i}w{k}" for k in range(75)]
        rows.append((i, " ".join(own), None, None))
        if i % 5 == 0:
            rows.append((10_000 + i, " ".join(own[:-35]), None, None))
    got = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    assert got == {i: i % 10_000 for i, *_ in rows}


def test_near_duplicates_that_consist_of_a_much_quoted_passage(spark, monkeypatch):
    """Two short copies are compared although many longer texts share their keys."""
    # With few keys, none is left to the copies alone.
    monkeypatch.setattr("tickerlake.llm.near_duplicates.BANDS", 4)
    rows = []
    for p in range(8):
        passage = [f"p{p}w{k}" for k in range(60)]
        rows += [(20_000 + 2 * p + n, " ".join(passage + [f"own{p}w{k}" for k in range(12 * n)]), None, None) for n in (0, 1)]
        rows += [(300 * p + i, " ".join(passage + [f"t{p}x{i}w{k}" for k in range(70)]), None, None) for i in range(300)]
    got = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    assert got == {i: i - i % 2 if i >= 20_000 else i for i, *_ in rows}


@pytest.mark.parametrize("percent", [80, 85])
def test_texts_at_the_threshold_share_a_key(percent):
    """Of these 300,000 pairs, 23 and 40 had none when keys shared minima."""
    picks, random = band_minima(percent / 100), np.random.RandomState(1)
    missed = 0
    for _ in range(30):
        agree = random.randint(0, 100, (10_000, picks.max() + 1), np.uint8) < percent
        missed += (~agree[:, picks].all(2).any(1)).sum()
    assert missed <= 3


def test_groups_under_a_key_are_compared_whole():
    bits = np.zeros((7, 8), np.uint64)
    bits[[1, 3, 5]] = np.uint64(2**64 - 1)
    bits[3, 0] = 0
    assert alike(bits, np.array([0, 5]), 20).tolist() == [0, 1, 0, 1, 0, 5, 6]


def test_near_duplicates_with_repeated_and_missing_ids(spark, odd):
    docs = read_table(spark, odd, "documents")
    assert near_duplicates(docs).count() == docs.count()
    assert near_duplicates(docs.limit(0)).count() == 0
    assert exact.exact_duplicates(docs.limit(0)).count() == 0


def test_links_are_exact():
    a = shingles(b"a b c d e f g h i j k l m n o p q r s t", 1)
    assert links([a, a[:16], a[:15]], 80).tolist() == [0, 0, 0]  # the third by way of the second
    assert links([a, a[:15]], 80).tolist() == [0, 1]


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(1, 60)] + [(100, 99), (100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in components(edges).collect()}
    assert got == {i: 1 for i in range(2, 61)} | {100: 99, 101: 99}
