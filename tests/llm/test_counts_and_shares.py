"""Exact random counts, source targets and the hash directory, against
brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradelens.llm import allocation, exact_dedup, mixing, queries, sharding, stages


def test_large_draws_follow_the_same_law():
    """Below numpy's limit both ways of drawing agree in mean and spread."""
    for good, bad, draws in ((40, 60, 30), (5, 100_000, 50_000), (300_000, 500_000, 1_000)):
        own, numpys = np.random.default_rng(1), np.random.default_rng(2)
        a = np.array([allocation.draw_by_weight(own, good, bad, draws) for _ in range(3000)])
        b = numpys.hypergeometric(good, bad, draws, 3000)
        assert a.min() >= max(0, draws - bad) and a.max() <= min(good, draws)
        assert abs(a.mean() - b.mean()) < 5 * b.std() / 3000**0.5 + 0.01 and a.std() == pytest.approx(b.std(), rel=0.1)


def test_large_populations_are_split_exactly():
    groups, places = [3 * 10**9, 10**9, 0, 7], [2 * 10**9, 2 * 10**9 + 7]
    got = np.array(allocation.split_counts(groups, places, np.random.default_rng(3)))
    assert got.sum(axis=0).tolist() == groups and got.sum(axis=1).tolist() == places and (got >= 0).all()
    spread = (2e9 * 0.75 * 0.25 * 0.5) ** 0.5
    assert abs(got[0, 0] - 1.5e9) < 6 * spread and got[0, 0] != 1.5e9


SCHEMA = "doc_id long, text string, source string, size int, draws string, target int"


@pytest.fixture(scope="module")
def rows():
    r = random.Random(4)
    size = lambda s: {"a": 3, "b": 40, "c": 9, "é": 25, None: 12}[s]
    return [(i, None if i == 7 else " ".join(["w"] * r.randint(0, 2 * size(s))), s, -1, "own", None) for i, s in enumerate(r.choices(["a", "b", "c", "é", None], k=400))]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def targets(rows):
    """Shares by weight; what is above twice a source's size is shared again."""
    sizes = {}
    for _, text, source, *_ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full, rest = {}, 1.5 * sum(sizes.values())
    while True:
        open_ = {s: w for s, w in weights.items() if s not in full}
        share = {s: rest * w / sum(open_.values()) for s, w in open_.items()}
        over = [s for s in share if share[s] > 2 * sizes[s]]
        if not over:
            return sizes, {**full, **share}
        for s in over:
            full[s] = 2.0 * sizes[s]
            rest -= full[s]


def test_mixture_meets_its_targets(docs, rows):
    got = mixing.mixture_draws(docs.drop("size", "draws", "target")).collect()
    sizes, wanted = targets(rows)
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        assert r.size == len((r.text or "").split()) and r.source_size == sizes[r.source] and r.target == pytest.approx(wanted[r.source])
        taken[r.source] += r.size * len(r.draws)
    largest = {s: max(len((t or "").split()) for _, t, source, *_ in rows if source == s) for s in sizes}
    assert all(abs(taken[s] - wanted[s]) <= largest[s] for s in sizes)
    assert {d.shard for r in got for d in r.draws} <= set(range(mixing.OUTPUT_SHARDS))


def test_splitting_tree_decides_what_is_taken(docs, monkeypatch):
    monkeypatch.setattr(mixing, "split_counts", lambda groups, places, rng: [[0] * len(groups)] * len(places))
    assert all(r.draws == [] for r in mixing.mixture_draws(docs).collect())


def test_mixing_stage_keeps_all_columns(spark, docs, rows):
    mixed = stages.mix_to_weights(spark, docs, "")
    assert mixed.columns == docs.columns and set(mixed.collect()) <= set(docs.collect()) and mixed.count() > 400


@pytest.mark.parametrize("hash_text", [F.xxhash64, lambda t: F.length(t).cast("long"), lambda t: F.lit(5).cast("long")])
def test_copies_are_told_apart_by_bytes(spark, hash_text):
    """Even if many different texts share a key."""
    texts = ["a", "b", "a", "", None, "ab", "ba", "ab", "é", "é"]
    docs = spark.createDataFrame([*enumerate(texts), (None, "a")], "doc_id long, text string")
    every = [*enumerate(texts), (None, "a")]
    for r in exact_dedup.exact_duplicates(docs, bucket_keys=2, hash_text=hash_text).collect():
        same = [i for i, t in every if hashlib.sha256((t or "").encode()).hexdigest() == r.text_sha256]
        last = max(i for i in same if i is not None)
        assert (r.keep_id, r.group_size, r.kept) == (last, len(same), r.doc_id == last)


def test_documents_are_found_through_the_directory(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a"), (2, "a")], "doc_id long, text string")
    build = exact_dedup.directory
    monkeypatch.setattr(exact_dedup, "directory", lambda *a: build(*a).where("false"))
    assert exact_dedup.exact_duplicates(docs).count() == 0


def test_shards_report_sizes_and_checksums(spark, tmp_path):
    import zlib

    texts = ["plain", "", None, "zwölf 🙂", "x" * 1000]
    spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in queries.document_shards(spark, str(tmp_path)).collect()}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        assert (got[i]["size"], got[i].text_crc32) == (len(data) + 16, zlib.crc32(data))
    assert sharding.even_sizes(5, 3) == [2, 2, 1] and re.fullmatch("rows", got[0].law)
