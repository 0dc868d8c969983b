"""Uniform shuffle of documents into shards of exact size.

The rows are in blocks (by a hash of their content, so that reruns and retried
tasks agree). How many rows of each block go to each shard is drawn first, by a
hypergeometric communication matrix whose sums are exact. Each block then deals
its rows, in random order, by those counts; after the exchange every shard puts
its rows in random order again. Every order of all rows is equally likely, and
shard sizes differ by one row at most.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.allocation import running_totals, split_counts
from tradelens.llm.frames import SMALL_BYTES
from tradelens.session import cut_lineage, literal_frame, small

BLOCK_ROWS = 1_000
MOST_BLOCKS = 2_048  # bounds the matrix, which is drawn on the driver
PIECE_ROWS = 5_000_000  # a shard is put in order in pieces of this many rows


def even_sizes(total: int, parts: int) -> list[int]:
    """``total`` in ``parts`` numbers at most one apart, the larger first."""
    return [total // parts + (i < total % parts) for i in range(parts)]


def _content(df: DataFrame, salt: int) -> F.Column:
    """A hash of the row; maps have none and are left out."""
    return F.xxhash64(F.lit(salt), *(F.col(f"`{c}`") for c, kind in df.dtypes if "map<" not in kind and kind != "variant"))


def shard_documents(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, the place in the shard
    (from 0, without gaps). Columns of these names are replaced.

    Any column may hold nulls, and rows may repeat: equal rows are dealt like
    different ones. An empty table stays empty. The same rows and seed give the
    same shards. The blocks are counted in one job. Row numbers move
    twice, and the rows themselves at most once, to join their places.
    """
    docs = docs.drop("shard", "slot")
    own = docs.columns
    # Written once with a number for each row, so that only numbers and hashes
    # are put in order, and a retried task finds every row under its number.
    numbered = docs.withColumns({"_row": F.monotonically_increasing_id(), "_first": _content(docs, 2 * seed), "_second": _content(docs, 2 * seed + 1)})
    numbered = cut_lineage(numbered, "numbered-rows")
    keyed = numbered.select("_row", "_first", "_second")
    # Block sizes for the finest cut; neighbours merge until there are about as many as needed.
    fine = {r[0]: r[1] for r in keyed.groupBy(F.pmod("_first", F.lit(MOST_BLOCKS)).alias("b")).count().toLocalIterator()}
    total = sum(fine.values())
    if not total:
        return docs.withColumns({"shard": F.lit(None).cast("int"), "slot": F.lit(None).cast("long")})
    blocks = min(MOST_BLOCKS, 1 << max(0, (total // BLOCK_ROWS).bit_length()))
    sizes = [0] * blocks
    for block, n in fine.items():
        sizes[block % blocks] += n
    pieces = -(-total // (shards * PIECE_ROWS))
    shard_sizes = even_sizes(total, shards)
    places = [n for size in shard_sizes for n in even_sizes(size, pieces)]
    matrix = np.array(split_counts(sizes, places, np.random.default_rng(seed))).T.tolist()
    dealt = F.broadcast(literal_frame(docs.sparkSession, [(i, running_totals(row)) for i, row in enumerate(matrix)], "_block bigint, _ends string"))
    before = [sum(places[i - i % pieces : i]) for i in range(len(places))]
    starts = F.broadcast(literal_frame(docs.sparkSession, [(i, i // pieces, n) for i, n in enumerate(before)], "_place int, shard int, _start bigint"))

    in_block = Window.partitionBy("_block").orderBy("_first", "_second", "_row")
    in_place = Window.partitionBy("_place").orderBy("_second", "_first", "_row")
    turn = F.row_number().over(in_block)
    out = keyed.withColumn("_block", F.pmod("_first", F.lit(blocks))).withColumn("_turn", turn).join(dealt, "_block")
    out = out.withColumn("_place", F.size(F.filter(F.split("_ends", ",").cast("array<bigint>"), lambda end: end < F.col("_turn"))))
    out = out.select("_row", "_first", "_second", "_place").withColumn("_slot", F.row_number().over(in_place) - 1).join(starts, "_place")
    out = cut_lineage(out.select("_row", "shard", (F.col("_slot") + F.col("_start")).cast("long").alias("slot")), "row-places")
    return numbered.join(small(out, SMALL_BYTES), "_row").select(*(F.col(f"`{c}`") for c in own), "shard", "slot")
