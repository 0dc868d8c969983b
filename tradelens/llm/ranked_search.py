"""Ranked lexical search with a K2-treap over the grid of terms and documents.

A cell of the grid holds a term's impact on a document's score. The grid is cut
into quarters again and again, and only quarters with impacts are stored: a
bitmap names a cell's occupied quarters, and each cell keeps the largest impact
inside. A query has a path to the row of each of its terms. All paths descend
together over ranges of documents: the cells they meet bound the score of any
document in the range. Ranges with the highest bounds are opened first, and
those that can't reach the best documents found so far are never opened.

Each task builds grids for its own documents, answers all queries from them and
passes on the best few documents of each query, so that no list of all matches
exists anywhere.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.words import text_groups
from tradelens.session import cut_lineage

GRID_POSTINGS = 3_000_000  # about as many impacts in one grid
STRIP = 6  # a term's row is 2^STRIP high, so ranges of that many documents have bounds of their own for each term
QUERY_BYTES = 4 << 20  # queries answered in one pass over the documents; their terms are broadcast

# Terms are runs of digits, letters and bytes of non-ASCII characters; A-Z lower-cased.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_ONES = np.array([bin(i).count("1") for i in range(16)], np.int64)


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return text.translate(_TERM_BYTES).split()


def _spread(x: np.ndarray) -> np.ndarray:
    """The bits of numbers below 2^32, each followed by a zero."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << np.uint64(shift)) & np.uint64(mask)
    return x


class Treap:
    """The impacts of a grid, given as rows (terms), columns (documents) and
    values above zero, no cell twice."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n_rows: int, n_columns: int):
        self.depth = max(int(n_rows).bit_length() + STRIP, int(n_columns).bit_length())
        codes = _spread(rows.astype(np.int64) << STRIP) << np.uint64(1) | _spread(columns)
        order = np.argsort(codes)
        codes, most = codes[order], values[order].astype(np.int64)
        # From the leaves up; the last entry of each level stands for a cell without impacts.
        self.most, self.quarters, self.first = [np.append(most, 0)], [], []
        for _ in range(self.depth):
            quarter, codes = np.uint8(1) << (codes & np.uint64(3)).astype(np.uint8), codes >> np.uint64(2)
            first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
            codes, most = codes[first], np.maximum.reduceat(most, first)
            self.quarters.insert(0, np.append(np.bitwise_or.reduceat(quarter, first), np.uint8(0)))
            self.first.insert(0, np.append(first, 0))
            self.most.insert(0, np.append(most, 0))

    def _open(self, level: int, cells: np.ndarray, starts: np.ndarray, rows: np.ndarray, weights: np.ndarray, least: int):
        """The halves of document ranges whose bound is at least ``least``:
        their cells one level down, one for each row, their starts and bounds."""
        row_bit = (rows << STRIP) >> (self.depth - 1 - level) & 1
        quarters, first = self.quarters[level][cells], self.first[level][cells]
        halves = []
        for half in (0, 1):
            quarter = 2 * row_bit + half
            below = first + _ONES[quarters & ((1 << quarter) - 1)]
            halves.append(np.where(quarters >> quarter & 1, below, -1))
        cells, starts = np.concatenate(halves), np.concatenate([2 * starts, 2 * starts + 1])
        bounds = self.most[level + 1][cells] @ weights
        kept = bounds >= least
        return cells[kept], starts[kept], bounds[kept]

    def best(self, rows: np.ndarray, weights: np.ndarray, k: int, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` columns with the largest weighted sums of their values in
        ``rows``, and these sums; equal sums by ``order``, a number per column."""
        level, cells, starts = 0, np.zeros((1, len(rows)), np.int64), np.zeros(1, np.int64)
        bounds = np.ones(1, np.int64)
        while level < self.depth - STRIP:
            cells, starts, bounds = self._open(level, cells, starts, rows, weights, 1)
            level += 1
        found, sums, least = np.empty(0, np.int64), np.empty(0, np.int64), 1
        promising, at, width = np.argsort(-bounds), 0, 2
        while at < len(promising) and bounds[promising[at]] >= least:
            chosen = promising[at : at + width]
            at, width = at + width, min(2 * width, 64)
            inner, columns, total = cells[chosen], starts[chosen], bounds[chosen]
            for below in range(level, self.depth):
                inner, columns, total = self._open(below, inner, columns, rows, weights, least)
            found, sums = np.concatenate([found, columns]), np.concatenate([sums, total])
            first = np.lexsort((order[found], -sums))[:k]
            found, sums = found[first], sums[first]
            if len(found) == k:
                least = max(1, int(sums[-1]))
        return found, sums


_POSTINGS = "ids array<long>, lengths binary, n_rows binary, rows binary, counts binary"


def _postings(vocabulary):
    """Per group of documents, how often each has the queries' terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_of = vocabulary.value.get
        for batch in batches:
            for at, texts in text_groups(batch.column("text")):
                found = [terms(t) for t in texts]
                lengths = np.array([len(f) for f in found], np.int64)
                rows = np.fromiter(map(row_of, chain.from_iterable(found), repeat(-1)), np.int64, lengths.sum())
                cells = (np.repeat(np.arange(len(texts)), lengths) << 32 | rows)[rows >= 0]
                cells, counts = np.unique(cells, return_counts=True)
                packed = [lengths, np.bincount(cells >> 32, minlength=len(texts)), cells & 0xFFFFFFFF, counts]
                yield pa.RecordBatch.from_arrays([pa.array([batch.column("id").slice(at, len(texts)).to_pylist()], pa.list_(pa.int64())),
                                                  *(pa.array([x.astype("<u4").tobytes()], pa.binary()) for x in packed)], ["ids", "lengths", "n_rows", "rows", "counts"])

    return run


def _numbers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u4").astype(np.int64)


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with each term. Row -1 counts those with any, and row -2 all terms."""
    for batch in batches:
        rows, documents = np.unique(_numbers(batch.column("rows")), return_counts=True)
        lengths = _numbers(batch.column("lengths"))
        yield pa.RecordBatch.from_arrays([pa.array(np.append(rows, [-1, -2])), pa.array(np.append(documents, [(lengths > 0).sum(), lengths.sum()]))], ["row", "n"])


def impacts(counts: np.ndarray, lengths: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """What ``counts`` occurrences of a term add to the scores of documents of
    ``lengths`` terms, before the term's weight. More occurrences add less and
    less, and a long document needs more of them."""
    m = 75 + 25 * lengths * documents // all_terms
    return 1_000_000_000 * counts // (1000 * counts + 12 * m)


def weight(documents: int, holding: int) -> int:
    """The weight of a term that ``holding`` of all documents have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _search(queries, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, documents, all_terms, n_rows = queries.value

        def answers(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(parts)
            ids = table["ids"].combine_chunks().flatten()
            lengths, n, rows, counts = (_numbers(table[name]) for name in ("lengths", "n_rows", "rows", "counts"))
            # Documents of like length are neighbours, so that the maxima of ranges are close to their members.
            place = np.argsort(np.argsort(lengths, kind="stable"))
            columns = np.repeat(place, n)
            treap = Treap(rows, columns, impacts(counts, np.repeat(lengths, n), documents, all_terms), n_rows, len(ids))
            back = np.argsort(place)
            by_id = np.argsort(pa.compute.array_sort_indices(ids).to_numpy())[back]  # nulls last
            hits = [(number, *treap.best(wanted, weights, k, by_id)) for number, wanted, weights in asked]
            sizes = [len(found) for _, found, _ in hits]
            found = np.concatenate([x[1] for x in hits]).astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(np.repeat([x[0] for x in hits], sizes)), ids.take(pa.array(back[found])),
                                               pa.array(np.concatenate([x[2] for x in hits]))], ["query", "id", "score"])

        parts, size = [], 0
        for batch in batches:
            for i in range(batch.num_rows):
                if len(batch.column("rows")[i].as_buffer()):
                    parts.append(batch.slice(i, 1))
                    size += len(batch.column("rows")[i].as_buffer()) // 4
                if size >= GRID_POSTINGS:
                    yield answers(parts)
                    parts, size = [], 0
        if parts:
            yield answers(parts)

    return run


def _answer(docs: DataFrame, queries: list, k: int) -> DataFrame | None:
    """``query`` (its place in the list), ``id`` and ``score`` of the best documents."""
    spark = docs.sparkSession
    asked = [terms((q["text"] or "").encode()) for q in queries]
    row_of = {term: row for row, term in enumerate(sorted({t for q in asked for t in q}))}
    postings = cut_lineage(docs.mapInArrow(_postings(spark.sparkContext.broadcast(row_of)), _POSTINGS), "postings")
    counted = postings.select("lengths", "rows").mapInArrow(_statistics, "row long, n long").groupBy("row").agg(F.sum("n").alias("n")).collect()
    holding = {r["row"]: r["n"] for r in counted}  # a number for each term of the queries
    documents, all_terms = holding.get(-1, 0), holding.get(-2, 0)
    plans = []
    for number, words in enumerate(asked):
        rows, repeats = np.unique(np.array([row_of[w] for w in words], np.int64), return_counts=True)
        weights = np.array([weight(documents, holding[r]) * int(n) if r in holding else 0 for r, n in zip(rows.tolist(), repeats)], np.int64)
        if weights.any():
            plans.append((number, rows[weights > 0], weights[weights > 0]))
    if not plans:
        return None
    shared = spark.sparkContext.broadcast((plans, documents, all_terms, len(row_of)))
    best = postings.mapInArrow(_search(shared, k), "query long, id long, score long")
    first = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return best.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)


def search(docs: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "doc_id", query_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """The ``k`` best documents of all ``docs`` for each text of ``queries``.

    Returns the query's id under its own name, ``rank`` (from 1), ``id`` and
    ``score`` (above zero). Equal scores are ranked by ascending id, a missing
    id last. A score adds up what each term of the query, repeats included,
    contributes: rare terms weigh more, and further occurrences in a document
    add less and less (see :func:`impacts` and :func:`weight`).

    Queries without matches, null texts among them, give no rows; nor does an
    empty table. A query row that is repeated whole counts once, and rows that
    share an id but not their text are ranked apart. Repeated documents are
    ranked each on its own. Queries beyond ``QUERY_BYTES`` take more than one
    pass over the documents.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    queries = queries.select(F.col(f"`{query_column}`").alias("name"), F.col(text_column).cast("string").alias("text")).where("text is not null").distinct()
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // QUERY_BYTES + 1
    kind = queries.schema["name"].dataType
    out = docs.sparkSession.createDataFrame([], "name string, rank int, id long, score long").withColumn("name", F.col("name").cast(kind))
    for i in range(passes):
        part = queries.where(F.pmod(F.xxhash64("name", "text"), F.lit(passes)) == i).collect()  # about QUERY_BYTES
        found = _answer(docs, part, k) if part else None
        if found is not None:
            names = docs.sparkSession.createDataFrame([(n, q["name"]) for n, q in enumerate(part)], f"query long, name {kind.simpleString()}")
            out = out.union(found.join(F.broadcast(names), "query").select("name", "rank", "id", "score"))
    return out.withColumnRenamed("name", query_column)
