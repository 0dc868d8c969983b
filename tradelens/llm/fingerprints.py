"""Fingerprints of documents that follow edits: a homomorphic multiset hash.

Every paragraph (the text between line breaks) is hashed to a wide vector, and
a document's fingerprint is the sum of its paragraphs' vectors, each lane modulo
2^16. So the order of paragraphs doesn't matter, and a paragraph is inserted or
deleted by adding or subtracting its vector, without the rest of the text.

The first ``DIGEST_LANES`` lanes of a paragraph are its BLAKE2 digest: they are
equal for equal collections of paragraphs and for no others. The other lanes
count the eight-byte windows of the paragraph, each with a random sign in a
random lane. The angle between two documents' lanes tells how much text they
share, also where no paragraph is the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.frames import identified
from tradelens.llm.words import GROUP_BYTES, mix
from tradelens.session import cut_lineage

DIGEST_LANES = 32
CONTENT_LANES = 256
WINDOW = 8  # bytes; the windows at a paragraph's end are shorter
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(WINDOW + 1)], np.uint64)


def fingerprints(texts: list[bytes]) -> np.ndarray:
    """The fingerprint of each UTF-8 text, a row of unsigned 16-bit lanes. Sums
    and differences of rows are those of the collections of paragraphs."""
    out = np.zeros((len(texts), DIGEST_LANES + CONTENT_LANES), np.uint16)
    if not texts:
        return out
    joined = b"\n".join(texts) + b"\n"
    digests = b"".join([hashlib.blake2b(p, digest_size=2 * DIGEST_LANES).digest() for p in joined[:-1].split(b"\n")])
    first = np.cumsum([0] + [t.count(b"\n") + 1 for t in texts[:-1]])
    out[:, :DIGEST_LANES] = np.add.reduceat(np.frombuffer(digests, "<u2").reshape(-1, DIGEST_LANES), first, axis=0, dtype=np.uint16)

    data = np.frombuffer(joined, np.uint8)
    breaks = np.flatnonzero(data == 10)
    left = np.repeat(breaks, np.diff(breaks, prepend=-1)) - np.arange(len(data))  # bytes to the end of the paragraph
    windows = np.ndarray(len(data), "<u8", joined + bytes(WINDOW), strides=(1,)) & _FIRST_BYTES[np.minimum(left, WINDOW)]
    owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    cells = (owner * (2 * CONTENT_LANES) + (mix(windows) & np.uint64(2 * CONTENT_LANES - 1)).astype(np.int64))[left > 0]
    counts = np.bincount(cells, minlength=len(texts) * 2 * CONTENT_LANES).reshape(len(texts), 2, CONTENT_LANES)
    out[:, DIGEST_LANES:] = (counts[:, 0] - counts[:, 1]).astype(np.uint16)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How much text the documents of each two rows share, from 0 to 1: the
    cosine of their content lanes, never negative. Equal fingerprints give 1."""
    x, y = (v[:, DIGEST_LANES:].astype(np.int16).astype(np.float64) for v in (a, b))
    norm = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    cosine = (x * y).sum(axis=1) / np.where(norm > 0, norm, 1)
    return np.where((a == b).all(axis=1), 1.0, np.clip(cosine, 0, 1))


def _half_replaced(text: str, following: str) -> tuple[str, str, str]:
    """The text whose second half (rounded down) gives way to the beginning of
    the following one, the paragraphs that go, and those that come."""
    half = len(text) // 2
    at = len(text) - half
    paragraph = text.rfind("\n", 0, at) + 1
    comes = text[paragraph:at] + following[:half]
    return text[:paragraph] + comes, text[paragraph:], comes


_EDITED = "id long, n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"


def _compare(ids: list, texts: list[str], following: list[str]) -> pa.RecordBatch:
    """One row per text. The edited text's fingerprint is updated, not made anew."""
    edits = [_half_replaced(t, f) for t, f in zip(texts, following)]
    encoded = lambda strings: [s.encode() for s in strings]
    own, ahead = fingerprints(encoded(texts)), fingerprints(encoded(following[-1:]))
    # Most texts are followed by the next one of the list.
    after = np.concatenate([own[1:], ahead])
    edited = own - fingerprints(encoded(e[1] for e in edits)) + fingerprints(encoded(e[2] for e in edits))
    columns = [pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()), pa.array([hashlib.sha256(e[0].encode()).hexdigest() for e in edits], pa.string()),
               *(pa.array([row.astype("<u2").tobytes() for row in v], pa.binary()) for v in (own, edited)),
               pa.array(likeness(own, edited)), pa.array(likeness(own, after))]
    return pa.RecordBatch.from_arrays(columns, ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text of a sorted partition with the next. The first text and
    the last, whose neighbours are elsewhere, are passed on in ``edge``."""
    edge = pa.struct([("part", pa.int32()), ("last", pa.bool_()), ("id", pa.int64()), ("text", pa.string())])
    part, ids, texts, size, begun = TaskContext.get().partitionId(), [], [], 0, False

    def at_edge(last: bool, i: int) -> pa.RecordBatch:
        nothing = _compare([], [], []).schema
        row = [pa.nulls(1, field.type) for field in nothing]
        return pa.RecordBatch.from_arrays([*row, pa.array([{"part": part, "last": last, "id": ids[i], "text": texts[i]}], edge)], [*nothing.names, "edge"])

    def compared() -> pa.RecordBatch:
        rows = _compare(ids[:-1], texts[:-1], texts[1:])
        return pa.RecordBatch.from_arrays([*rows.columns, pa.nulls(rows.num_rows, edge)], [*rows.schema.names, "edge"])

    for batch in batches:
        for i, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
            ids.append(i)
            texts.append(text or "")
            size += len(texts[-1])
            if not begun:
                yield at_edge(False, 0)
                begun = True
            if size >= GROUP_BYTES and len(texts) > 1:
                yield compared()
                ids, texts, size = ids[-1:], texts[-1:], len(texts[-1])
    if begun:
        yield compared()
        yield at_edge(True, -1)


def _compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            yield _compare([row["id"]], [row["text"]], [row["following"]])


def fingerprint_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document's fingerprint, and how it follows an edit of the text.

    Returns one row per input row: ``id``, ``n_chars`` (code points),
    ``fingerprint``, then what becomes of it when the second half of the text
    gives way to as much of the next document's beginning
    (``edited_fingerprint``, ``edited_sha256`` of that text), and how like the
    fingerprint is to the edited text's and to the next document's
    (``near_edited``, ``near_next``). The next document is that with the next
    larger id, and the smallest comes after the largest.

    A null text is an empty one. Rows without an id come first, and rows that
    share an id stand in the order of their texts' hashes. An empty table gives
    no rows. Other columns are left out. Texts move once, to be put in order.
    """
    ordered = identified(docs, id_column, text_column).repartitionByRange("id", "text_hash").sortWithinPartitions("id", "text_hash")
    walked = ordered.select("id", "text").mapInArrow(_walk, f"{_EDITED}, edge struct<part:int,last:boolean,id:long,text:string>")
    walked = cut_lineage(walked, "fingerprints", "zstd")
    # Two texts for each written part: its last one is followed by the first of the next part.
    edges = walked.where("edge is not null").select("edge.*")
    firsts = edges.where("not last").select("part", F.col("text").alias("following"))
    in_order = Window.orderBy("part")
    turns = firsts.select("part", F.coalesce(F.lead("part").over(in_order), F.min("part").over(Window.partitionBy())).alias("next_part"))
    last = edges.where("last").join(turns, "part").select("id", "text", F.col("next_part").alias("part")).join(firsts, "part")
    between = last.select("id", "text", "following").mapInArrow(_compare_pairs, _EDITED)
    return walked.where("edge is null").drop("edge").union(between)
