"""Mix sources to target weights.

Each source has a weight and a target: its share of the words that the mixture
holds. A source's documents are cut into blocks at random. Its quota is then an
exact number of blocks, whole passes over the source first, and the documents
of one last block that bring it to the target. A splitting tree deals the
quotas among the output shards (see :mod:`tradelens.llm.allocation`), so every
shard is a random sample of the mixture. Which blocks of a source a shard gets
is a random permutation of them, and each block goes to one shard per pass.

Sources are categories: the driver holds a few numbers for each.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.allocation import running_totals, split_counts
from tradelens.llm.sharding import even_sizes
from tradelens.session import cut_lineage, literal_frame, small

WEIGHTS = (5, 2, 1)
MIXTURE_SHARE = 1.5  # words in the mixture, as a share of all words
MOST_PASSES = 2  # no document is taken more often
BLOCKS = 4_096  # blocks of all sources together, about; more if they would have over BLOCK_ROWS documents
BLOCK_ROWS = 50_000
OUTPUT_SHARDS = 64
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: F.Column) -> F.Column:
    """Number of words; none for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = MIXTURE_SHARE, most: int = MOST_PASSES) -> DataFrame:
    """``target`` words of each source, from ``source`` and ``source_size``.

    Sources in code-point order, null last, have the weights in turn. They
    share ``share`` of all words by weight; no target exceeds ``most`` times
    its source, and what is over goes to the others by weight, until none is
    above. That is one level per unit of weight, the same for all sources that
    stay below their limit; limits are reached in the order of limit to weight.
    """
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    s = sizes.withColumn("weight", F.get(cycle, (F.row_number().over(in_order) - 1) % len(weights)))
    s = s.withColumn("limit", F.col("source_size") * float(most))
    everything = Window.partitionBy()
    filled = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    s = s.withColumn("level", (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                     / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    # The first source, in order of filling, whose limit is above the level sets it.
    s = s.withColumn("final", F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)["level"])
    return s.select("source", "source_size", F.least("limit", F.coalesce(F.col("final") * F.col("weight"), "limit")).alias("target"))


def mixture_draws(docs: DataFrame, seed: int = 0, source_column: str = "source", text_column: str = "text", weights=WEIGHTS,
                  share: float = MIXTURE_SHARE, output_shards: int = OUTPUT_SHARDS) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` and
    ``draws``: one element for each time that the mixture takes the document,
    with its ``shard`` and ``order`` there. Columns of these names are replaced.

    Nulls count as one more source and as texts without words. Equal rows are
    taken alike. An empty table stays empty. Rerun on the same rows, the result
    is the same.
    """
    spark = docs.sparkSession
    docs = docs.drop("size", "source_size", "target", "draws")
    own = [F.col(f"`{c}`") for c in docs.columns]
    text = F.col(text_column).cast("string")
    content = F.xxhash64(F.lit(seed), *(F.col(f"`{c}`") for c, kind in docs.dtypes if "map<" not in kind and kind != "variant"))
    sized = docs.withColumns({"size": word_count(text), "_source": F.col(source_column).cast("string"), "_at": content})
    rows = cut_lineage(sized.select(F.col("_source").alias("source"), F.col("_at").alias("at"), "size"), "sizes")
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share)
    sources = targets.collect()  # one row per category
    if not sources:
        return docs.withColumns({"size": F.lit(0).cast("long"), "source_size": F.lit(0).cast("long"), "target": F.lit(0.0),
                                 "draws": F.array().cast("array<struct<shard:int,order:bigint>>")})
    total = sum(r["source_size"] for r in sources)
    all_blocks = max(BLOCKS, rows.count() // BLOCK_ROWS)
    plan = []
    for number, r in enumerate(sources):
        passes = r["target"] / r["source_size"] if r["source_size"] else 0.0
        plan.append((number, r["source"], r["source_size"], r["target"], max(1, round(all_blocks * r["source_size"] / max(1, total))),
                     int(passes), r["target"] - int(passes) * r["source_size"]))
    plan_schema = "number int, source string, source_size bigint, target double, blocks bigint, passes int, rest double"
    plans = F.broadcast(literal_frame(spark, plan, plan_schema))

    # The last, partial pass takes whole blocks while they fit, then documents of the next block.
    placed = rows.join(plans, rows["source"].eqNullSafe(plans["source"])).withColumn("block", F.pmod("at", "blocks"))
    by_block = placed.groupBy("number", "rest", "block").agg(F.sum("size").alias("words"))
    until = Window.partitionBy("number").orderBy("block")
    by_block = by_block.withColumn("total", F.sum("words").over(until))
    last = by_block.where("total > rest").groupBy("number").agg(F.min(F.struct("block", (F.col("total") - F.col("words")).alias("before"))).alias("m"))
    last = cut_lineage(last.select("number", F.col("m.block").alias("block"), F.col("m.before").alias("before")), "last-blocks")
    inside = placed.join(F.broadcast(last), ["number", "block"])
    through = F.sum("size").over(Window.partitionBy("number").orderBy("at").rangeBetween(Window.unboundedPreceding, 0))
    inside = inside.withColumn("through", F.col("before") + through).where(F.col("through") - F.col("size") / 2 <= F.col("rest"))
    cuts = {r["number"]: (r["block"], r["cut"]) for r in last.join(inside.groupBy("number").agg(F.max("at").alias("cut")), "number", "left").collect()}

    quotas = [n[4] * n[5] + (cuts[n[0]][0] + 1 if n[0] in cuts else n[4] if n[6] > 0 else 0) for n in plan]
    counts = np.array(split_counts(quotas, even_sizes(sum(quotas), output_shards), np.random.default_rng(seed))).T.tolist()
    dealt = [(*n, *cuts.get(n[0], (n[4] if n[6] > 0 else 0, None)), running_totals(c)) for n, c in zip(plan, counts)]
    dealt = literal_frame(spark, dealt, plan_schema + ", last_block bigint, cut bigint, ends string")
    # A source's blocks, once per pass, in random order: the shards take them in turn.
    turns = dealt.select("*", F.explode(F.sequence(F.lit(0), F.col("passes"))).alias("pass")).select(
        "*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block")).where("pass < passes or block <= last_block")
    shuffled = Window.partitionBy("number").orderBy(F.xxhash64(F.lit(seed), "number", "pass", "block"), "pass", "block")
    turns = turns.withColumn("turn", F.row_number().over(shuffled))
    shard = F.size(F.filter(F.split("ends", ",").cast("array<bigint>"), lambda end: end < F.col("turn")))
    # Turns beyond what the tree dealt to all shards are nobody's.
    turns = turns.withColumn("shard", shard).where(F.col("shard") < output_shards)
    chosen = turns.groupBy("number", "block").agg(F.sort_array(F.collect_list(F.struct("pass", "shard"))).alias("_turns"))
    blocks = dealt.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block")).join(chosen, ["number", "block"], "left").select(
        F.col("source").alias("_name"), F.col("block").alias("_block"), "_turns", "passes", "last_block", "cut")
    blocks = small(cut_lineage(blocks, "block-shards"))

    out = sized.join(plans.select(F.col("source").alias("_key"), "source_size", "target", "blocks"), F.col("_source").eqNullSafe(F.col("_key")))
    out = out.withColumn("_own", F.pmod("_at", "blocks"))
    out = out.join(blocks, F.col("_source").eqNullSafe(F.col("_name")) & (F.col("_own") == F.col("_block")), "left")
    taken = F.filter(F.coalesce("_turns", F.array().cast("array<struct<pass:int,shard:int>>")), lambda t: (
        t["pass"] < F.col("passes")) | (F.col("_block") < F.col("last_block")) | F.coalesce(F.col("_at") <= F.col("cut"), F.lit(False)))
    draws = F.transform(taken, lambda t: F.struct(t["shard"].alias("shard"), F.xxhash64("_at", t["pass"]).alias("order")))
    return out.select(*own, "size", "source_size", "target", draws.alias("draws"))


def mix_sources(docs: DataFrame, source_column: str = "source", text_column: str = "text", **options) -> DataFrame:
    """The mixture: a row of ``docs`` for each time that it is taken, with its
    output ``mix_shard`` and its ``mix_order`` there; columns of these names are
    replaced, all others stay. To write the shards, part the rows by the one and
    sort them by the other."""
    docs = docs.drop("mix_shard", "mix_order")
    own = {c: f"_own_{i}" for i, c in enumerate(docs.columns)}  # apart from the columns that the draws add
    drawn = mixture_draws(docs.withColumnsRenamed(own), source_column=own[source_column], text_column=own[text_column], **options)
    drawn = drawn.withColumn("_draw", F.explode("draws"))
    return drawn.select(*(F.col(n).alias(c) for c, n in own.items()), F.col("_draw.shard").alias("mix_shard"), F.col("_draw.order").alias("mix_order"))
