"""SimHash near-duplicates: link documents whose fingerprints nearly agree.

A document's fingerprint has one bit for each bit position that is set in more
than half of its shingles' hashes. Two fingerprints link when they differ in at
most ``max_distance`` bits; documents that links connect form a group.

Fingerprints are compared once for all their documents. The 64 bits are cut
into ``max_distance + 2`` blocks; two fingerprints that link agree in at least
two of them, so only fingerprints that share two blocks are compared. Those
comparisons are bit-sliced: each bit position is stored as a plane across all
candidates, and distances are counted for 64 pairs at a time with carry-save
bitwise counters. Words of pairs that have all passed the distance are dropped
before the next planes are read.

Where very many fingerprints share two blocks, the bits of the other blocks are
cut in the same way, and only fingerprints that share two of these parts as well
are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.components import components
from tradelens.llm.frames import identified, match_rows
from tradelens.llm.words import text_groups
from tradelens.session import cut_lineage, small

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
CROWDED = 20_000  # fingerprints that share two blocks: more are told apart by their other bits
_LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: bytes, size: int) -> list[int]:
    """XXH64 of each ``size`` consecutive words, A-Z lower-cased and joined by
    spaces; the whole sequence if it is shorter, nothing without words."""
    words = text.lower().split()
    if len(words) <= size:
        return [xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)] if words else []
    joined, digest, seed = b" ".join(words), xxhash.xxh64_intdigest, HASH_SEED
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    return [digest(joined[a : b - 1], seed) for a, b in zip(starts, starts[size:])]


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A fingerprint for each of the consecutive groups of hashes: the bits
    set in more than half of the group; zero for an empty group."""
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    counts = counts[full]
    starts = np.cumsum(counts) - counts
    # Eight bit positions are summed at once in the bytes of a word, so a sum
    # may hold at most 255 hashes.
    parts = -(-counts // 255)
    part_starts = np.cumsum(parts) - parts
    cuts = np.repeat(starts, parts) + 255 * (np.arange(parts.sum()) - np.repeat(part_starts, parts))
    for shift in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(shift)) & _LANES, cuts)
        ones = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8).astype(np.int64), part_starts)
        for byte in range(8):
            out[full] |= (2 * ones[:, byte] > counts).astype(np.uint64) << np.uint64(8 * byte + shift)
    return out


def _fingerprints(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_groups(batch.column("text")):
                hashes = [shingle_hashes(t, size) for t in texts]
                flat = np.fromiter((h for x in hashes for h in x), np.uint64)
                bits = majority_bits(flat, np.array([len(x) for x in hashes]))
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(at, len(texts)), batch.column("text_hash").slice(at, len(texts)),
                                                  pa.array(bits.view(np.int64))], ["id", "text_hash", "fingerprint"])

    return run


def _planes(values: np.ndarray) -> np.ndarray:
    """Bit plane ``j`` holds bit ``j`` of every value, 64 values to a word."""
    padded = np.zeros(-(-len(values) // 64) * 64 + 64, np.uint64)
    padded[: len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(bits.T.copy(), axis=1, bitorder="little").view(np.uint64)


def _ahead(planes: np.ndarray, words: np.ndarray, k: int) -> np.ndarray:
    """The given words of the planes, read ``k`` values further on."""
    skip, shift = divmod(k, 64)
    last = planes.shape[1] - 1
    low = planes[:, np.minimum(words + skip, last)]
    if not shift:
        return low
    return (low >> np.uint64(shift)) | (planes[:, np.minimum(words + skip + 1, last)] << np.uint64(64 - shift))


def near_pairs(planes: np.ndarray, n: int, k: int, max_distance: int) -> np.ndarray:
    """Positions ``i`` below ``n`` whose value differs from that at ``i + k``
    in at most ``max_distance`` bits."""
    words = np.arange(-(-n // 64))
    counter = [np.zeros(len(words), np.uint64) for _ in range((max_distance + 1).bit_length())]
    over = np.zeros(len(words), np.uint64)
    for j in range(0, 64, 8):
        for carry in planes[j : j + 8, words] ^ _ahead(planes[j : j + 8], words, k):
            for bit in range(len(counter)):
                counter[bit], carry = counter[bit] ^ carry, counter[bit] & carry
            over |= carry
            # The count has passed the distance once it equals it plus one.
            hit = ~np.uint64(0)
            for bit, plane in enumerate(counter):
                hit = hit & (plane if (max_distance + 1) >> bit & 1 else ~plane)
            over |= hit
        alive = over != ~np.uint64(0)
        words, over, counter = words[alive], over[alive], [c[alive] for c in counter]
        if not len(words):
            break
    near = np.unpackbits((~over).view(np.uint8), bitorder="little").reshape(-1, 64)
    at, bit = np.nonzero(near)
    found = words[at] * 64 + bit
    return found[found < n]


def link_within_runs(keys: np.ndarray, values: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among distinct values with the same key (keys come sorted): each
    linked value with the one that stands for its group, so no more links than
    values however dense a group is."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    lengths = np.diff(np.append(starts, len(keys)))
    longest = np.argsort(-lengths, kind="stable")
    longest = longest[lengths[longest] > 1]
    starts, lengths = starts[longest], lengths[longest]
    if not len(starts):
        return values[:0], values[:0]
    # Longest runs first: those with a k-th neighbour are a prefix.
    offsets = np.cumsum(lengths) - lengths
    order = np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())
    values, run = values[order], np.repeat(np.arange(len(starts)), lengths)
    planes, root = _planes(values), np.arange(len(values))
    for k in range(1, int(lengths[0])):
        n = int(lengths[lengths > k].sum())
        i = near_pairs(planes, n, k, max_distance)
        i = i[i + k < n]
        i = i[run[i] == run[i + k]]
        a, b = root[i], root[i + k]
        while (apart := a != b).any():
            np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
            while (root[root] != root).any():
                root = root[root]
            a, b = root[i], root[i + k]
    linked = np.flatnonzero(root != np.arange(len(root)))
    return values[linked], values[root[linked]]


def _link_sorted(max_distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = None
        for batch in batches:
            rows = np.stack([batch.column("key").to_numpy(), batch.column("fingerprint").to_numpy()])
            rows = rows if left is None else np.concatenate([left, rows], axis=1)
            whole = np.searchsorted(rows[0], rows[0, -1]) if rows.shape[1] else 0  # the last key may go on
            left = rows[:, whole:]
            yield links(rows[:, :whole])
        if left is not None:
            yield links(left)

    def links(rows: np.ndarray) -> pa.RecordBatch:
        found = (rows[1, :0],) * 2 if not rows.shape[1] else link_within_runs(rows[0], rows[1].view(np.uint64), max_distance)
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in found], ["a", "b"])

    return run


def _two_of(bits: F.Column, n_bits: int, parts: int) -> list[tuple[F.Column, F.Column]]:
    """Every two of the parts into which the lowest ``n_bits`` are cut, as one
    number, and all other parts as another."""
    edges = [n_bits * i // parts for i in range(parts + 1)]
    part = [F.shiftrightunsigned(bits, a).bitwiseAND((1 << (b - a)) - 1) for a, b in zip(edges, edges[1:])]
    width = -(-n_bits // parts)

    def joined(chosen) -> F.Column:
        out = F.lit(0).cast("long")
        for i in chosen:
            out = F.shiftleft(out, width).bitwiseOR(part[i])
        return out

    return [(joined(two), joined(i for i in range(parts) if i not in two)) for two in combinations(range(parts), 2)]


def fingerprint_links(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct values of ``fingerprint``
    within the distance.

    A task compares the fingerprints that share two blocks. If these are more
    than ``CROWDED``, they differ in the other blocks alone, so those that link
    also agree in two of as many parts of these. With two bits of distance, at
    most 65,536 distinct fingerprints are then compared with each other.
    """
    blocks = max_distance + 2
    keys = [F.struct(F.xxhash64(F.lit(n), two).alias("key"), rest.alias("rest")) for n, (two, rest) in enumerate(_two_of(F.col("fingerprint"), 64, blocks))]
    rows = fingerprints.select("fingerprint", F.inline(F.array(*keys)))
    crowded = cut_lineage(rows.groupBy("key").count().where(F.col("count") > CROWDED).select("key"), "crowded-keys")
    apart = [F.xxhash64(F.lit(n), "key", two) for n, (two, _) in enumerate(_two_of(F.col("rest"), max_distance * -(-64 // blocks), blocks))]
    crowd = rows.join(small(crowded), "key", "left_semi").select(F.explode(F.array(*apart)).alias("key"), "fingerprint")
    rows = rows.join(small(crowded), "key", "left_anti").select("key", "fingerprint").union(crowd)
    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(_link_sorted(max_distance), "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE,
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The group of every document: ``id``, ``text_hash``, ``fingerprint``
    (long) and ``component_id``, the smallest id in the group.

    One row per input row. A null or blank text has fingerprint zero and links
    like any other. Rows without an id belong to their group; a group without
    any id has a null ``component_id`` and is told apart by ``component``.
    """
    docs = identified(docs, id_column, text_column)
    prints = cut_lineage(docs.mapInArrow(_fingerprints(shingle_words), "id long, text_hash long, fingerprint long"), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    roots = components(fingerprint_links(distinct, max_distance))
    named = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("component"))
    named = cut_lineage(named, "fingerprint-groups")
    first = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = named.select("fingerprint", "component").join(first, "component")
    return prints.join(groups, "fingerprint").select("id", "text_hash", "fingerprint", "component", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE,
                         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id,
    rows without an id last. Of rows repeated whole, one stays."""
    groups = cut_lineage(near_duplicate_groups(docs, shingle_words, max_distance, id_column, text_column), "groups")
    order = F.struct(F.col("id").isNull().alias("none"), "id", "text_hash")
    stays = groups.groupBy("component").agg(F.min(order).alias("stays"))
    rows = groups.groupBy("component", "id", "text_hash").agg(F.count("*").alias("copies")).join(stays, "component")
    rows = cut_lineage(rows.select("id", "text_hash", "copies", (order == F.col("stays")).alias("kept")), "decisions")
    out = match_rows(docs, rows.where("not kept or copies > 1"), "left_anti", id_column, text_column)
    repeated = rows.where("kept and copies > 1")
    if repeated.isEmpty():
        return out
    return out.union(match_rows(docs, repeated, "left_semi", id_column, text_column).dropDuplicates([id_column, text_column]))
