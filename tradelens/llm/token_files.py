"""Token files: documents as token ids in patched frame-of-reference blocks.

The files are Parquet tables, so tasks commit them whole and any Spark or Arrow
reader opens them. A row is a segment: whole documents in ascending id order.
Its ids are cut into blocks of 256. A block stores its smallest id, the
differences to it packed at a width that most of them fit, and a list of
exceptions for those that don't. ``block_starts`` gives the first byte of each
block, so one block can be read without those before it.
"""

from __future__ import annotations

import codecs
import string
import unicodedata
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.llm.frames import identified
from tradelens.llm.words import text_groups

BLOCK_IDS = 256
PACKED_SHARE = 0.9  # share of a block's ids that must fit the packed width
SEGMENT_IDS = 1 << 18
_PACKED = int(BLOCK_IDS * PACKED_SHARE) - 1
CACHED_WORDS = 600_000

SEGMENT = ("part int, start long, n_ids int, ids array<long>, lengths array<int>, "
           "block_starts array<int>, bases array<int>, widths array<tinyint>, data binary")


def pack(ids: np.ndarray) -> dict:
    """Blocks of the ids: per block its start in ``data``, smallest id and width."""
    blocks = -(-len(ids) // BLOCK_IDS)
    padded = np.resize(ids, 0) if not blocks else np.concatenate([ids, np.repeat(ids[-1:], blocks * BLOCK_IDS - len(ids))])
    values = padded.reshape(-1, BLOCK_IDS).astype(np.uint32)
    bases = values.min(axis=1) if blocks else np.empty(0, np.uint32)
    values = values - bases[:, None]
    fits = np.partition(values, _PACKED, axis=1)[:, _PACKED] if blocks else bases
    widths = np.ceil(np.log2(fits.astype(np.float64) + 1)).astype(np.int64)
    over = values >> widths.astype(np.uint32)[:, None] > 0
    exceptions = over.sum(axis=1)
    starts = np.cumsum(np.append(0, BLOCK_IDS // 8 * widths + 5 * exceptions))
    data = np.empty(starts[-1], np.uint8)
    for width in np.unique(widths):
        own = np.flatnonzero(widths == width)
        low = values[own].astype("<u2" if width <= 16 else "<u4")
        bits = np.unpackbits(low.view(np.uint8).reshape(len(own), BLOCK_IDS, -1), axis=2, bitorder="little")[:, :, :width]
        rows = np.packbits(bits.reshape(len(own), -1), axis=1, bitorder="little")
        data[starts[own][:, None] + np.arange(rows.shape[1])] = rows
    block, place = np.nonzero(over)
    # A block's exceptions follow its packed ids: first all their places, then all their values.
    number = np.arange(len(block)) - np.repeat(np.cumsum(exceptions) - exceptions, exceptions)
    first = (starts[:-1] + BLOCK_IDS // 8 * widths)[block]
    data[first + number] = place
    data[(first + exceptions[block] + 4 * number)[:, None] + np.arange(4)] = values[block, place].astype("<u4").view(np.uint8).reshape(-1, 4)
    return {"block_starts": starts.astype(np.int32), "bases": bases.view(np.int32), "widths": widths.astype(np.int8), "data": data.tobytes()}


def unpack(n_ids: int, block_starts: np.ndarray, bases: np.ndarray, widths: np.ndarray, data: bytes) -> np.ndarray:
    """The ids that :func:`pack` was given."""
    raw = np.frombuffer(data, np.uint8)
    out = np.empty((len(bases), BLOCK_IDS), np.uint32)
    for width in np.unique(widths):
        own, size = np.flatnonzero(widths == width), BLOCK_IDS * int(width) // 8
        bits = np.unpackbits(raw[block_starts[own][:, None] + np.arange(size)], axis=1, bitorder="little").reshape(len(own), BLOCK_IDS, width)
        values = np.zeros((len(own), BLOCK_IDS), np.uint32)
        for bit in range(width):
            values |= bits[:, :, bit].astype(np.uint32) << np.uint32(bit)
        exceptions = (np.diff(block_starts)[own] - size) // 5
        for row in np.flatnonzero(exceptions):
            start, n = block_starts[own[row]] + size, exceptions[row]
            values[row, raw[start : start + n]] = np.frombuffer(data, "<u4", n, start + n)
        out[own] = values
    return (out + bases.view(np.uint32)[:, None]).reshape(-1)[:n_ids]


class _Cache(dict):
    """Ids by word, worked out when they are first asked for. Kept are those used
    since the last but one time that ``CACHED_WORDS`` new words had come in."""

    def __init__(self, encode: Callable[[bytes], bytes]):
        super().__init__()
        self.encode = encode
        self.older: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.older = self.copy()
            self.clear()
        ids = self[word] = self.older.get(word) or self.encode(word)
        return ids


class WordEncoder:
    """Encodes texts word by word for a byte-pair vocabulary that drops white
    space, lower-cases, and keeps runs of letters apart from everything else.

    Words repeat, so their ids are kept, and so are those of their parts: "End",
    "end," and "end" share their letters.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.words, self.pieces = _Cache(self._encode), _Cache(self._piece)
        # Byte-level vocabularies write each byte as a printable character.
        printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        others = iter(range(256, 512))
        self.characters = "".join(chr(b if b in printable else next(others)) for b in range(256))

    def _piece(self, piece: bytes) -> bytes:
        text, _ = codecs.charmap_decode(piece, "strict", self.characters)
        return array("I", [t.id for t in self.model.tokenize(text)]).tobytes()

    def _encode(self, word: bytes) -> bytes:
        # Letters, then punctuation without apostrophes (they may begin a contraction).
        letters = word.rstrip(_PUNCTUATION)
        if letters.isalpha():  # A to Z
            lowered = letters.lower()
        else:
            text = letters.decode()
            lowered = text.lower()
            plain = unicodedata.is_normalized("NFC", text) and "Σ" not in text
            if not (text.isalpha() and lowered.isalpha() and plain):
                return np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()
            lowered = lowered.encode()
        tail = word[len(letters):]
        return self.pieces[lowered] + self.pieces[tail] if tail else self.pieces[lowered]

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text as little-endian 32-bit integers."""
        return b"".join(map(self.words.__getitem__, text.split()))


_PUNCTUATION = string.punctuation.replace("'", "").encode()
_encoders: dict[str, WordEncoder] = {}


def _write_segments(tokenizer_path: str, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def segment(part: int, start: int, ids: list[int | None], texts: list[bytes]) -> pa.RecordBatch:
        tokens = np.frombuffer(b"".join(texts), "<u4")
        row = {"part": part, "start": start, "n_ids": len(tokens), "ids": ids, "lengths": [len(t) // 4 for t in texts], **pack(tokens)}
        types = [pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()),
                 pa.list_(pa.int32()), pa.list_(pa.int8()), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row.values(), types)], list(row))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _encoders:
            _encoders[tokenizer_path] = WordEncoder(tokenizer_path)
        encoder, part = _encoders[tokenizer_path], TaskContext.get().partitionId()
        start, ids, tokens, size = 0, [], [], 0
        for batch in batches:
            all_ids = batch.column("id").to_pylist()
            for at, texts in text_groups(batch.column("text")):
                for i, text in enumerate(texts, at):
                    ids.append(all_ids[i])
                    tokens.append(encoder.encode(text) + end)
                    size += len(tokens[-1]) // 4
                    if size >= SEGMENT_IDS:
                        yield segment(part, start, ids, tokens)
                        start, ids, tokens, size = start + size, [], [], 0
        if ids:
            yield segment(part, start, ids, tokens)

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every whole text and write the files to ``path``, which every
    executor reaches. Each document ends with ``end_id``. A null text is an
    empty one; documents without an id come first, and rows that share an id
    stand in the order of their texts' hashes. The tokenizer's file must be
    readable on the executors. ``path`` must not exist yet."""
    ordered = identified(docs, id_column, text_column).repartitionByRange("id", "text_hash").sortWithinPartitions("id", "text_hash")
    ordered.select("id", "text").mapInArrow(_write_segments(tokenizer_path, end_id), SEGMENT).write.parquet(path)


def _segment_ids(batch: pa.RecordBatch) -> Iterator[tuple[dict, np.ndarray]]:
    for i in range(batch.num_rows):
        row = {name: batch.column(name)[i] for name in batch.schema.names}
        arrays = [np.asarray(row[name].values) for name in ("block_starts", "bases", "widths")]
        yield row, unpack(row["n_ids"].as_py(), *arrays, row["data"].as_py())


def _read_documents(with_tokens: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, ids in _segment_ids(batch):
                lengths = np.asarray(row["lengths"].values).astype(np.int64)
                starts, data = np.cumsum(lengths) - lengths, ids.astype("<u4")
                sums = [zlib.crc32(data[a : a + n]) for a, n in zip(starts, lengths)]
                columns = {"part": pa.array([row["part"].as_py()] * len(lengths), pa.int32()), "id": row["ids"].values,
                           "start": pa.array(starts + row["start"].as_py()), "n_tokens": pa.array(lengths), "ids_crc32": pa.array(sums, pa.int64())}
                if with_tokens:
                    columns["tokens"] = pa.array(np.split(ids.view(np.int32), starts[1:]), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)

    return run


def read_token_files(spark: SparkSession, path: str, with_tokens: bool = True) -> DataFrame:
    """The documents in the files: ``id``, ``start`` (tokens of all documents
    before it), ``n_tokens``, ``ids_crc32`` (of the ids as little-endian 32-bit
    integers) and, if wanted, ``tokens``. All ids are decoded either way."""
    segments = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each written part
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    schema = "part int, id long, start long, n_tokens long, ids_crc32 long" + ", tokens array<int>" * with_tokens
    docs = segments.mapInArrow(_read_documents(with_tokens), schema)
    return docs.join(parts, "part").withColumn("start", F.col("start") + F.col("offset")).drop("part", "offset")
