"""Align the tokens that two tokenizers make of the same texts.

Both tokenizers cut a text's bytes. Where a token of either side (A and B) ends
at the same byte, a group ends; tokens of the two sides whose bytes overlap are
linked. Links come from merging the two sorted lists of ends by merge paths: a
binary search on each of many diagonals of the merge grid finds where the path
crosses it. That cuts the merge into independent pieces of equal work, however
the ends are spread over documents. The pieces advance side by side, a link a
step, and the group ends they meet, put one after another, stitch groups that
cross pieces.

How often each pair of token ids is linked in all texts is counted in Spark. A
bundle of documents keeps its links as places in its own list of distinct
pairs, and asks for the counts of that list once.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.session import cut_lineage

PIECE_STEPS = 256
BUNDLE_BYTES = 6 << 20  # texts aligned at once, and at least one
FAR = 255  # stands for a gap too wide for one byte

# How byte-level vocabularies cut texts before merging bytes.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class ByteLevelTokens:
    """A byte-level BPE vocabulary in the JSON format of the tokenizers library."""

    def __init__(self, path: str):
        from tiktoken import Encoding

        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        # Each byte is written as a printable character.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {**{chr(b): b for b in printable}, **{chr(256 + i): b for i, b in enumerate(others)}}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items()}
        # Ids are in the order of the merges, so they are ranks: this encoder gives the library's ids in a quarter of its time.
        self.encoder = Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoder.encode_ordinary(" " + t) for t in texts]


class PieceTokens:
    """A sentencepiece vocabulary, which puts a space before each text."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_file=path)
        self.tokens = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
                       for i, p in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def _crossings(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many of the first ``diagonals`` ends, in merged order, are of ``a``.
    Of equal ends that of ``a`` comes first."""
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (low < high).any():
        middle = (low + high) >> 1
        before = a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonals - middle - 1, 0, len(b) - 1)]
        open_ = low < high
        low = np.where(open_ & before, middle + 1, low)
        high = np.where(open_ & ~before, middle, high)
    return low


def merge_ends(a: np.ndarray, b: np.ndarray, piece_steps: int = PIECE_STEPS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Merge the rising ends of two cuts of the same bytes.

    Returns the places in ``a`` and in ``b`` of every two tokens that overlap,
    and how many tokens of ``a`` and of ``b`` each group and those before it
    have. Both lists end at the same byte, or are empty.
    """
    if not len(a):
        return (np.empty(0, np.int64),) * 4
    total = len(a) + len(b)
    starts = np.arange(0, total, piece_steps)
    i = _crossings(a, b, starts)
    j = starts - i
    a, b = np.append(a, np.iinfo(np.int64).max), np.append(b, np.iinfo(np.int64).max)
    path = np.empty((piece_steps, len(starts)), np.int64)  # places in a and b, packed
    closes = np.zeros((piece_steps, len(starts)), bool)
    last = np.where(i > 0, a[i - 1], -1)  # the last end of a that was passed
    for step in range(piece_steps):
        next_a, next_b = a[i], b[j]
        path[step] = i << 32 | j
        closes[step] = last == next_b
        from_a = next_a <= next_b
        last = np.where(from_a, next_a, last)
        i = np.minimum(i + from_a, len(a) - 1)
        j = np.minimum(j + ~from_a, len(b) - 1)
    path, closes = path.T.reshape(-1)[:total], closes.T.reshape(-1)[:total]
    links, ends = path[~closes], path[closes]
    return links >> 32, links & 0xFFFFFFFF, ends >> 32, (ends & 0xFFFFFFFF) + 1


class Aligner:
    """Aligns bundles of texts, given the two vocabularies."""

    def __init__(self, byte_level_path: str, pieces_path: str):
        self.a, self.b = ByteLevelTokens(byte_level_path), PieceTokens(pieces_path)
        self.lengths = [np.array([len(t) for t in side.tokens], np.int64) for side in (self.a, self.b)]
        # Each id as text, followed by what comes after it inside a group or at its side's end.
        self.words = [f"{i}{mark}".encode() for side, end in ((self.a, "|"), (self.b, ";")) for mark in (",", end) for i in range(len(side.tokens))]

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both sides, none for a text that the second side changes."""
        a, b = self.a.encode(texts), self.b.encode(texts)
        piece = self.b.tokens.__getitem__
        for i, text in enumerate(texts):
            if not text or b"".join(map(piece, b[i])) != b" " + text.encode():
                a[i], b[i] = [], []
        return a, b

    def align(self, texts: list[str]) -> dict[str, np.ndarray | list]:
        """Numbers of tokens, groups and links of each text, its groups as a
        digest, and the id pair of every link, text by text."""
        ids, counts = [], []
        for side in self.encode(texts):
            counts.append(np.array([len(x) for x in side], np.int64))
            ids.append(np.fromiter(chain.from_iterable(side), np.int64, counts[-1].sum()))
        (a, b), (n_a, n_b) = ids, counts
        link_a, link_b, group_a, group_b = merge_ends(*(np.cumsum(size[x]) for size, x in zip(self.lengths, ids)))
        bounds_a = np.concatenate([[0], np.cumsum(n_a)])
        n_groups, n_links = (np.diff(np.searchsorted(x, bounds_a, side)) for x, side in ((group_a, "right"), (link_a, "left")))

        # Write groups in order: first their ids of a, then those of b.
        size_a, size_b = np.diff(group_a, prepend=0), np.diff(group_b, prepend=0)
        mark_a, mark_b, order = a.copy(), b + 2 * len(self.a.tokens), np.empty(len(a) + len(b), np.int64)
        mark_a[group_a - 1] += len(self.a.tokens)
        mark_b[group_b - 1] += len(self.b.tokens)
        order[np.arange(len(a)) + np.repeat(group_b - size_b, size_a)] = mark_a
        order[np.arange(len(b)) + np.repeat(group_a, size_b)] = mark_b
        word, digests, at = self.words.__getitem__, [], 0
        for n in (n_a + n_b).tolist():
            digests.append(hashlib.sha256(b"".join(map(word, order[at : at + n].tolist()))[:-1]).hexdigest() if n else "")
            at += n
        return {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links, "groups_sha256": digests, "pairs": a[link_a] << 32 | b[link_b]}


def _pack_gaps(places: np.ndarray, n_links: np.ndarray) -> bytes:
    """Sorted places of each text's links, as the gaps between them."""
    owner = np.repeat(np.arange(len(n_links), dtype=np.int64), n_links)
    gaps = np.diff(np.sort(owner << 32 | places) & 0xFFFFFFFF, prepend=0)
    far = (gaps < 0) | (gaps >= FAR)
    small = np.where(far, FAR, gaps).astype(np.uint8)
    return zstandard.compress(len(small).to_bytes(8, "little") + small.tobytes() + gaps[far].astype("<i4").tobytes(), 1)


def _unpack_gaps(packed: bytes) -> np.ndarray:
    data = zstandard.decompress(packed)
    gaps = np.frombuffer(data, np.uint8, int.from_bytes(data[:8], "little"), 8).astype(np.int64)
    gaps[gaps == FAR] = np.frombuffer(data, "<i4", -1, 8 + len(gaps)) if (gaps == FAR).any() else 0
    return np.cumsum(gaps)


_aligners: dict[tuple[str, str], Aligner] = {}
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_BUNDLE = "bundle long, ids array<long>, " + ", ".join(f"{name} array<long>" for name in _COUNTS) + ", groups_sha256 array<string>, pairs binary, pair_links binary, links binary"


def _bundles(byte_level_path: str, pieces_path: str):
    def packed(number: int, ids: list, texts: list[str]) -> pa.RecordBatch:
        key = byte_level_path, pieces_path
        if key not in _aligners:
            _aligners[key] = Aligner(*key)
        found = _aligners[key].align(texts)
        coded = pa.array(found["pairs"]).dictionary_encode()
        places = coded.indices.to_numpy()
        often = np.bincount(places, minlength=len(coded.dictionary))
        order = np.argsort(-often, kind="stable")  # frequent pairs first, so that gaps are small
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        row = [number, ids, *(found[name] for name in _COUNTS), found["groups_sha256"], coded.dictionary.to_numpy()[order].astype("<i8").tobytes(),
               often[order].astype("<i8").tobytes(), _pack_gaps(rank[places], found["n_links"])]
        kinds = [pa.int64(), pa.list_(pa.int64()), *(pa.list_(pa.int64()) for _ in _COUNTS), pa.list_(pa.string()), pa.binary(), pa.binary(), pa.binary()]
        names = ["bundle", "ids", *_COUNTS, "groups_sha256", "pairs", "pair_links", "links"]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, texts, size = TaskContext.get().partitionId() << 24, [], [], 0
        for batch in batches:
            for i, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                ids.append(i)
                texts.append(text or "")
                size += len(texts[-1])
                if size >= BUNDLE_BYTES:
                    yield packed(number, ids, texts)
                    number, ids, texts, size = number + 1, [], [], 0
        if ids:
            yield packed(number, ids, texts)

    return run


def _pair_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for bundle, pairs, links in zip(*(batch.column(name).to_pylist() for name in ("bundle", "pairs", "pair_links"))):
            pairs, links = np.frombuffer(pairs, "<i8"), np.frombuffer(links, "<i8")
            for at in range(0, len(pairs), 100_000):
                part = slice(at, at + 100_000)
                n = len(pairs[part])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(n, bundle)), pa.array(np.arange(at, at + n, dtype=np.int32)), pa.array(pairs[part]), pa.array(links[part])],
                                                 ["bundle", "place", "pair", "links"])


ALIGNED = "id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _answer(bundles, answers):
    """Per document of a bundle, the sums over its links."""
    import pandas as pd

    out = []
    for row in bundles.to_dict("records"):
        count, best = np.zeros(len(answers), np.int64), np.zeros(len(answers), np.int64)
        count[answers["place"]], best[answers["place"]] = answers["links"], answers["best"]
        places = _unpack_gaps(row["links"])
        ends = np.cumsum(row["n_links"])
        sums = [np.diff(np.concatenate([[0], np.cumsum(v[places])])[np.concatenate([[0], ends])]) for v in (best, count)]
        out.append(pd.DataFrame({"id": pd.array(row["ids"], "Int64"), **{name: row[name] for name in _COUNTS},
                                 "n_best": sums[0], "count_sum": sums[1], "groups_sha256": row["groups_sha256"]}))
    return pd.concat(out)


def align_tokens(docs: DataFrame, byte_level_path: str, pieces_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How a byte-level BPE (side A) and a sentencepiece vocabulary (side B)
    cut each whole text, with a space before it.

    Returns one row per input row: ``id``, the numbers of tokens ``n_a`` and
    ``n_b``, of groups and of links; ``n_best``, the links whose pair of ids is
    among the most frequent ones of its B id in all texts; ``count_sum``, the
    frequencies of its links' pairs added up; and ``groups_sha256``, a digest of
    the groups written as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that B changes (as those that hold its sign
    for a space), have no tokens: their numbers are 0 and the digest is empty.
    Repeated rows count each time. Ids must be whole numbers or null. The
    vocabulary files must be readable on the executors.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    bundles = cut_lineage(rows.mapInArrow(_bundles(byte_level_path, pieces_path), _BUNDLE), "aligned-bundles")
    pairs = bundles.select("bundle", "pairs", "pair_links").mapInArrow(_pair_rows, "bundle long, place int, pair long, links long")
    counts = cut_lineage(pairs.groupBy("pair").agg(F.sum("links").alias("links")), "pair-counts")
    b_id = F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b")
    most = counts.groupBy(b_id).agg(F.max("links").alias("most"))  # no more rows than B has ids
    counts = counts.withColumn("b", b_id).join(F.broadcast(most), "b").select("pair", "links", (F.col("links") == F.col("most")).cast("int").alias("best"))
    answers = pairs.select("bundle", "place", "pair").join(counts, "pair").select("bundle", "place", "links", "best")
    told = bundles.drop("pairs", "pair_links")
    return told.groupBy("bundle").cogroup(answers.groupBy("bundle")).applyInPandas(_answer, ALIGNED)
