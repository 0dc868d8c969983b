"""Exact deduplication by an extendible-hash index on shared files.

A text's 64-bit hash is its key; the leading bits of the key name its bucket.
While a bucket holds more keys than allowed, the directory doubles: the
bucket's keys are told apart by one more bit. Every document then goes to its
bucket. There, texts that share a key are chained and told apart by comparing
their bytes; each link of a chain is one entry of the index, with its copies
counted and the row that stays. Tasks own ranges of keys and write their
buckets in key order. A document finds its copies by looking up its bucket.

Copies are counted before they are shuffled, so a text that a third of all rows
share is no more work for its owner than any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.frames import SMALL_BYTES
from tradelens.session import cut_lineage, small

BUCKET_KEYS = 100_000
CELL_BITS = 6  # how much finer than a full bucket keys are counted for the directory


def _leading(bits) -> F.Column:
    """The first bits of a key; none of them for zero."""
    return F.when(F.lit(bits) == 0, F.lit(0).cast("long")).otherwise(F.shiftrightunsigned("key", 64 - max(1, bits)))


def directory(keys: DataFrame, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """The bucket of each ``cell`` (a range of ``key``): its ``depth``, the
    number of leading bits its keys share, and ``bucket``, those bits. Also
    ``cell_bits``, the bits of a key that name its cell."""
    total = keys.count()
    most = max(0, (total // bucket_keys).bit_length()) + CELL_BITS
    cells = cut_lineage(keys.groupBy(_leading(most).alias("cell")).agg(F.count("*").alias("n")), "key-cells")
    depth, settled, overfull = 0, [], cells
    while True:
        prefix = F.shiftright("cell", most - depth)
        counted = overfull.groupBy(prefix.alias("bucket")).agg(F.sum("n").alias("keys"))
        fits = counted.where((F.col("keys") <= bucket_keys) | F.lit(depth == most)).select("bucket")
        level = overfull.withColumn("bucket", prefix)
        settled.append(level.join(fits, "bucket", "left_semi").select("cell", F.lit(depth).alias("depth"), "bucket"))
        if depth == most or counted.where(F.col("keys") > bucket_keys).isEmpty():
            break
        # Small buckets are settled at this depth; the directory doubles for the others.
        overfull = cut_lineage(level.join(fits, "bucket", "left_anti").select("cell", "n"), "overfull")
        depth += 1
    out = settled[0]
    for level in settled[1:]:
        out = out.union(level)
    return out.withColumn("cell_bits", F.lit(most))


def build_index(entries: DataFrame, texts: DataFrame) -> DataFrame:
    """Write the index and return it: ``depth``, ``bucket``, ``key``,
    ``digest``, ``group_size`` and ``keep`` (the row that stays).

    ``entries`` has ``depth``, ``bucket``, ``key``, ``digest``, ``id`` and
    ``row`` of each document; ``texts`` has ``key`` and the whole ``text``.
    """
    place = ["depth", "bucket", "key"]
    chains = entries.groupBy(*place).agg(F.count("*").alias("rows"), F.max(F.struct("id", "row", "digest")).alias("one"))
    chains = cut_lineage(chains, "chains")
    alone = chains.where("rows = 1").select(*place, "one.digest", F.col("rows").alias("group_size"), F.struct("one.id", "one.row").alias("keep"))
    # Only texts that share a key are read again, to compare their bytes.
    shared = chains.where("rows > 1").select(*place)
    compared = texts.join(small(shared, SMALL_BYTES), "key").groupBy(*place, "text").agg(F.count("*").alias("group_size"))
    compared = compared.select(*place, F.sha2("text", 256).alias("digest"), "group_size")
    last = entries.join(small(shared, SMALL_BYTES), place, "left_semi").groupBy(*place, "digest").agg(F.max(F.struct("id", "row")).alias("keep"))
    index = alone.unionByName(compared.join(last, [*place, "digest"]))
    return cut_lineage(index.repartitionByRange("key").sortWithinPartitions("key"), "text-index")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", bucket_keys: int = BUCKET_KEYS,
                     hash_text: Callable[[F.Column], F.Column] = F.xxhash64) -> DataFrame:
    """For every row: the id, ``keep_id`` (the largest id among equal texts),
    ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when all their bytes are, whatever ``hash_text`` (64 bits)
    makes of them; a null text equals an empty one. Exactly one row of each
    group is kept, also where rows share the largest id or have none; a missing
    id is smaller than any. Other columns are left out.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_column).alias("id"), text.alias("text"), hash_text(text).alias("key"))
    entries = texts.select("id", F.monotonically_increasing_id().alias("row"), "key", F.sha2("text", 256).alias("digest"))
    entries = cut_lineage(entries, "text-keys")  # fixes the row numbers
    cells = directory(entries.select("key").distinct(), bucket_keys)
    bits = cells.select("cell_bits").first()
    cell = _leading(bits[0] if bits else 1)
    entries = entries.withColumn("cell", cell).join(small(cells.drop("cell_bits")), "cell").drop("cell")
    index = build_index(entries, texts.select("key", "text"))
    return entries.join(index, ["depth", "bucket", "key", "digest"]).select(
        F.col("id").alias(id_column), F.col("keep.id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"),
        F.col("digest").alias("text_sha256"))
