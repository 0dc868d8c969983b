"""Substring deduplication: remove passages that an earlier document has.

A window is a fixed number of consecutive words. A word is removed when a
window that covers it also starts in a document with a smaller id. Windows are
judged on the input, so the result does not depend on any order of removal.

1. Every partition counts its windows in a count-min sketch. A window is
   counted under its *anchor*, the smallest hash among the shorter word
   sequences it holds; equal windows have equal anchors and neighbours share
   them, so the sketches see a small share of the positions. The merged sketch
   never counts too low.
2. Runs of windows whose anchor is estimated repeated are grouped exactly by
   all their words. Runs that an earlier document has whole are settled; the
   rest are grouped window by window. Nothing repeated is lost: the first
   document to hold a run always takes part in the second grouping.

The sketch has a fixed size, since every task reads the merged one. On a corpus
that fills it, more windows go through the exact grouping, about a tenth of the
word positions, and the result is the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.frames import identified, join_on_identity
from tradelens.llm.words import Words, sliding_min, text_groups
from tradelens.session import cut_lineage

WINDOW_WORDS = 50
SKETCH_BITS = 26  # counters in each of the two rows of the sketch: 16 MB of flags in all
BLOCK_BITS = 16
_FLUSH = 1 << 20  # anchors that a task gathers before it emits part of its sketch


def _runs(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one anchor: the text's position in
    the group, the first window, the number of windows and the anchor."""
    gram = (window + 1) // 2
    anchors = sliding_min(words.all_sequences(gram), window - gram + 1)
    counts = words.counts()
    text = np.repeat(np.arange(len(counts)), counts)[: len(anchors)]
    inside = np.arange(len(anchors)) + window <= words.offsets[text + 1]
    new = np.ones(len(anchors), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
    edge = np.flatnonzero(new | ~inside)
    length = np.diff(np.append(edge, len(anchors)))
    keep = inside[edge]
    edge, length = edge[keep], length[keep]
    return text[edge], edge, length, anchors[edge]


def _cells(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The counter of each anchor in both rows of the sketch."""
    mask = np.uint64((1 << SKETCH_BITS) - 1)
    return (anchors & mask).astype(np.int64), ((anchors >> np.uint64(32)) & mask).astype(np.int64)


def _partition_sketch(window: int):
    """Sketch of a partition: for each block of counters, those above zero."""

    def emit(found: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        blocks, cells, counts = [], [], []
        for row, all_cells in enumerate(_cells(np.concatenate(found))):
            cell, count = np.unique(all_cells, return_counts=True)
            block, starts = np.unique(cell >> BLOCK_BITS, return_index=True)
            low, two = (cell & ((1 << BLOCK_BITS) - 1)).astype(np.uint16), np.minimum(count, 2).astype(np.uint8)
            for b, i, j in zip(block, starts, np.append(starts[1:], len(cell))):
                blocks.append((row << (SKETCH_BITS - BLOCK_BITS)) + int(b))
                cells.append(low[i:j].tobytes())
                counts.append(two[i:j].tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), pa.array(cells, pa.binary()), pa.array(counts, pa.binary())],
                                         ["block", "cells", "counts"])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for _, texts in text_groups(batch.column(0)):
                found.append(_runs(Words(texts), window)[3])
                size += len(found[-1])
                if size >= _FLUSH:
                    yield from emit(found)
                    found, size = [], 0
        if size:
            yield from emit(found)

    return sketch


def _merge_block(parts):
    """Sum one block of the partition sketches; flag counters of two or more."""
    import pandas as pd

    total = np.zeros(1 << BLOCK_BITS, np.int64)
    for cells, counts in zip(parts["cells"], parts["counts"]):
        total[np.frombuffer(cells, np.uint16)] += np.frombuffer(counts, np.uint8)
    return pd.DataFrame({"block": parts["block"].iloc[:1], "repeated": [np.packbits(total >= 2).tobytes()]})


def repeated_counters(docs: DataFrame, window: int) -> np.ndarray:
    """The merged count-min sketch of all windows, as one flag for each
    counter that reached two. Its size is fixed by ``SKETCH_BITS``."""
    sketches = docs.select("text").mapInArrow(_partition_sketch(window), "block int, cells binary, counts binary")
    merged = sketches.groupBy("block").applyInPandas(_merge_block, "block int, repeated binary")
    flags = np.zeros((2 << (SKETCH_BITS - BLOCK_BITS), 1 << (BLOCK_BITS - 3)), np.uint8)
    for block, repeated in merged.toLocalIterator():
        flags[block] = np.frombuffer(repeated, np.uint8)
    return flags.reshape(2, -1)


def _estimated_repeated(flags: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    out = np.ones(len(anchors), bool)
    for row, cell in zip(flags, _cells(anchors)):
        out &= (row[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 == 1
    return out


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


RUN = "id long, text_hash long, first int, windows int, hash_a long, hash_b long"


def _repeated_runs(window: int, sketch):
    """Runs of windows that the sketch holds for repeated, hashed whole."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = sketch.value
        for batch in batches:
            for at, texts in text_groups(batch.column("text")):
                words = Words(texts)
                text, first, length, anchors = _runs(words, window)
                keep = _estimated_repeated(flags, anchors)
                text, first, length = text[keep], first[keep], length[keep]
                end = first + length + window - 1
                rows = pa.array(text + at)
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").take(rows), batch.column("text_hash").take(rows),
                    pa.array((first - words.offsets[text]).astype(np.int32)), pa.array(length.astype(np.int32)),
                    _longs(words.sequences(first, end)), _longs(words.sequences(first, end, 1)),
                ], ["id", "text_hash", "first", "windows", "hash_a", "hash_b"])

    return find


def _single_windows(window: int):
    """Each window of the given runs as a run of its own."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts, lengths = batch.column("firsts"), batch.column("lengths")
            for at, texts in text_groups(batch.column("text")):
                words = Words(texts)
                own_firsts, own_lengths = firsts.slice(at, len(texts)), lengths.slice(at, len(texts))
                text = np.repeat(np.arange(len(texts)), own_firsts.value_lengths().to_numpy(zero_copy_only=False))
                first, length = own_firsts.flatten().to_numpy(), own_lengths.flatten().to_numpy().astype(np.int64)
                text = np.repeat(text, length)
                within = np.arange(len(text)) - np.repeat(np.cumsum(length) - length, length)
                position = np.repeat(first, length) + within
                start = position + words.offsets[text]
                rows = pa.array(text + at)
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").take(rows), batch.column("text_hash").take(rows),
                    pa.array(position.astype(np.int32)), pa.array(np.ones(len(text), np.int32)),
                    _longs(words.sequences(start, start + window)), _longs(words.sequences(start, start + window, 1)),
                ], ["id", "text_hash", "first", "windows", "hash_a", "hash_b"])

    return split


def _first_holders(runs: DataFrame) -> DataFrame:
    """``runs`` with ``holder``, the smallest id of a document with the same
    words. Documents without an id count as the last ones."""
    order = F.coalesce("id", F.lit((1 << 63) - 1))
    holders = runs.groupBy("hash_a", "hash_b").agg(F.min(order).alias("holder"))
    return runs.join(holders, ["hash_a", "hash_b"]).withColumn("earlier", F.col("holder") < order)


def _merge_spans(window: int):
    """Per document, the runs to remove as few spans of words."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for firsts, lengths in zip(batch.column("firsts"), batch.column("lengths")):
                start = np.asarray(firsts.values)
                end = start + np.asarray(lengths.values) + window - 1
                order = np.argsort(start, kind="stable")
                start, end = start[order], np.maximum.accumulate(end[order])
                new = np.append(True, start[1:] > end[:-1])
                spans.append(np.stack([start[new], end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)]], 1).ravel())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text_hash"), pa.array(spans, pa.list_(pa.int32()))],
                                             ["id", "text_hash", "spans"])

    return merge


def _runs_by_document(runs: DataFrame) -> DataFrame:
    # One sort order for both lists; a document's runs are bounded by its length.
    pairs = runs.groupBy("id", "text_hash").agg(F.collect_set(F.struct("first", "windows")).alias("runs"))
    return pairs.select("id", "text_hash", F.col("runs.first").alias("firsts"), F.col("runs.windows").alias("lengths"))


def repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The spans of words to remove: ``id``, ``text_hash`` (of the whole text)
    and ``spans``, pairs of first word and word after the last. ``docs`` has
    the columns of :func:`tradelens.llm.frames.identified`."""
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_counters(docs, window))
    runs = _first_holders(cut_lineage(docs.mapInArrow(_repeated_runs(window, sketch), RUN), "window-runs"))
    runs = cut_lineage(runs.select("id", "text_hash", "first", "windows", "earlier"), "settled-runs")
    open_runs = cut_lineage(_runs_by_document(runs.where(~F.col("earlier"))), "open-runs")
    single = join_on_identity(docs, open_runs, "inner").mapInArrow(_single_windows(window), RUN)
    single = _first_holders(cut_lineage(single, "windows"))
    removed = runs.where("earlier").select("id", "text_hash", "first", "windows").unionByName(
        single.where("earlier").select("id", "text_hash", "first", "windows"))
    spans = _runs_by_document(removed).mapInArrow(_merge_spans(window), "id long, text_hash long, spans array<int>")
    return cut_lineage(spans, "repeated-spans")


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, n_words, n_removed = [], [], []
        for text, spans in zip(batch.column("text").cast(pa.binary()), batch.column("spans")):
            words = (text.as_py() or b"").split()
            n_words.append(len(words))
            spans = spans.as_py() or []
            for start, end in zip(spans[-2::-2], spans[::-2]):
                del words[start:end]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                          pa.array(kept, pa.binary()).cast(pa.string())], ["id", "n_words", "n_removed", "text"])


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document without the passages that an earlier one has.

    Returns one row per input row: the id, ``n_words``, ``n_removed`` and
    ``text``, the kept words joined by one space. Other columns are left out,
    whatever their names. A null text has no words. Rows that share an id are
    neither earlier nor later than one another, so they keep what they share;
    rows without an id count as the last ones. Texts shorter than a window stay
    whole. An empty table gives no rows.
    """
    docs = identified(docs, id_column, text_column)
    spans = repeated_spans(docs, window)
    out = join_on_identity(docs, spans, "left").select("id", "text", "spans").mapInArrow(
        _remove_spans, "id long, n_words long, n_removed long, text string")
    return out.withColumnRenamed("id", id_column)
