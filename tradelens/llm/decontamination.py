"""Find benchmark passages in training documents with a positional inverted index.

The index stores, for each term that the benchmark uses, its postings: the
documents and positions where it stands. A benchmark window (consecutive words
of an item) is looked up from its rarest term: the positions of that term, less
its place in the window, are where the window might start; the list of the next
rarest term, adjusted in the same way, is intersected with them, and only what
is left is compared with the other terms. Common words are thus never joined
with every document that holds them.

With ``slack`` above zero a term may stand that many words off its place, and
with ``share`` below one some terms may be missing: proximity matches.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.frames import SMALL_BYTES, without
from tradelens.session import cut_lineage, small

WINDOW_WORDS = 10
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: F.Column) -> F.Column:
    """Words of a text with A-Z lower-cased; none for null."""
    lowered = F.translate(text.cast("string"), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def benchmark_windows(items: DataFrame, size: int = WINDOW_WORDS, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """``item_id`` and ``window`` (array of words) for every ``size``
    consecutive words of an item; a shorter item is one window."""
    w = items.select(F.col(id_column).alias("item_id"), words(F.col(text_column)).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return w.select("item_id", "words", F.explode(starts).alias("at")).select("item_id", F.slice("words", F.col("at"), size).alias("window")).distinct()


def build_index(docs: DataFrame, vocabulary: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """Write the postings of the terms in ``vocabulary`` (``word``, ``term``
    from 1) and return them with the list of documents.

    Postings: ``row`` (number of the document's row), ``position`` (from 1) and
    ``term``. Documents: ``row``, ``id`` and ``n_words``. Both are one table,
    where position 0 stands for the document.
    """
    own = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), words(F.col(text_column)).alias("words"))
    marked = F.concat(F.array(F.lit("")), F.col("words"))
    terms = vocabulary.union(vocabulary.sparkSession.sql("SELECT '' AS word, 0 AS term"))
    placed = own.select("row", "id", F.size("words").alias("n_words"), F.posexplode(marked).alias("position", "word"))
    table = cut_lineage(placed.join(small(cut_lineage(terms, "vocabulary"), SMALL_BYTES), "word").select("row", "id", "n_words", "position", "term"), "postings")
    return table.where("term > 0").select("row", "position", "term"), table.where("term = 0").select("row", "id", "n_words")


def window_matches(postings: DataFrame, windows: DataFrame, slack: int = 0, share: float = 1.0) -> DataFrame:
    """``row``, ``start`` (position of the first word) and ``window`` (its
    number) of every match.

    ``windows`` has ``window`` and ``terms`` (array of term numbers). A match
    holds the window's two rarest terms and at least ``share`` of its terms,
    each within ``slack`` words of its place. Terms that no posting has make a
    window's rarest ones, so such a window is looked up in vain only once.
    """
    counts = cut_lineage(postings.groupBy("term").agg(F.count("*").alias("n")), "term-counts")
    terms = windows.select("window", F.size("terms").alias("size"), F.posexplode("terms").alias("place", "term"))
    terms = terms.join(small(counts, SMALL_BYTES), "term", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    rarity = F.row_number().over(Window.partitionBy("window").orderBy("n", "place"))  # a window has few terms
    terms = cut_lineage(terms.withColumn("rarity", rarity), "window-terms")

    def list_of(rank: int) -> DataFrame:
        chosen = terms.where(F.col("rarity") == rank).select("window", "size", "place", "term")
        return postings.join(small(chosen, SMALL_BYTES), "term").select("row", "window", "size", (F.col("position") - F.col("place")).alias("start"))

    found = list_of(1)
    # The next rarest term's list holds only positions that some window could use.
    second = terms.where("rarity = 2").select("window", "place", "term")
    wanted = found.join(small(second, SMALL_BYTES), "window", "left").select("row", "window", "size", "start", "term", (F.col("start") + F.col("place")).alias("at"))
    near = wanted.where("term is not null").withColumn("position", F.explode(F.sequence(F.col("at") - slack, F.col("at") + slack)))
    lists = postings.join(small(second.select("term").distinct(), SMALL_BYTES), "term", "left_semi")
    both = near.join(lists, ["row", "position", "term"]).select("row", "window", "size", "start")
    found = cut_lineage(both.union(wanted.where("term is null").select("row", "window", "size", "start")).distinct(), "candidates")

    expected = found.where("size > 2").join(small(terms.select("window", "place", "term"), SMALL_BYTES), "window")
    expected = expected.withColumn("position", F.explode(F.sequence(F.col("start") + F.col("place") - slack, F.col("start") + F.col("place") + slack)))
    rows = cut_lineage(found.select("row").distinct(), "candidate-rows")
    lists = postings.join(small(rows, SMALL_BYTES), "row", "left_semi")
    hits = expected.join(lists, ["row", "position", "term"]).groupBy("row", "start", "window", "size")
    hits = hits.agg(F.count("*") if not slack else F.size(F.collect_set("place")).alias("n")).toDF("row", "start", "window", "size", "n")
    whole = hits.where(F.col("n") >= F.ceil(F.col("size") * share)).select("row", "start", "window")
    return whole.union(found.where("size <= 2").select("row", "start", "window"))


def _hits(docs: DataFrame, benchmark: DataFrame, size: int, slack: int, share: float, id_column: str, text_column: str,
          item_column: str, item_text_column: str) -> tuple[DataFrame, DataFrame]:
    """The index's list of documents and, for those with matches, ``row``,
    ``n_hit`` and ``items``."""
    windows = cut_lineage(benchmark_windows(benchmark, size, item_column, item_text_column), "benchmark-windows")
    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    # Numbered over one sorted list: the benchmark's words, not the corpus's.
    vocabulary = cut_lineage(vocabulary.select("word", F.row_number().over(Window.orderBy("word")).alias("term")), "benchmark-terms")
    numbered = windows.select("window").distinct().select("window", F.row_number().over(Window.orderBy("window")).alias("number"))
    numbered = cut_lineage(numbered, "numbered-windows")
    terms = numbered.select("number", F.posexplode("window").alias("place", "word")).join(vocabulary, "word").groupBy("number").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("place", "term"))), lambda t: t["term"]).alias("terms"))
    terms = cut_lineage(terms.withColumnRenamed("number", "window"), "window-term-lists")
    postings, rows = build_index(docs, vocabulary, id_column, text_column)
    matches = cut_lineage(window_matches(postings, terms, slack, share), "matches")

    sizes = terms.select("window", F.size("terms").alias("size"))
    last = F.col("start") + F.col("size") - 1
    covered = matches.join(small(sizes), "window").select("row", "start", last.alias("last")).distinct()
    covered = covered.select("row", F.explode(F.sequence("start", "last")).alias("position")).distinct().groupBy("row").agg(F.count("*").alias("n_hit"))
    owners = numbered.join(windows, "window").select(F.col("number").alias("window"), "item_id")
    items = matches.select("row", "window").distinct().join(small(cut_lineage(owners, "window-items")), "window")
    items = items.groupBy("row").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    return rows, cut_lineage(covered.join(items, "row"), "hits")


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, slack: int = 0, share: float = 1.0, id_column: str = "doc_id",
                  text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """For every document row: the id, ``n_words``, ``n_hit`` (words inside a
    benchmark window that occurs in the document) and ``items``, the ids of the
    items with such windows, sorted as strings.

    A null or blank text has no words and no hits; null or blank items match
    nothing. Repeated rows each get a result. Other columns are left out.
    """
    rows, facts = _hits(docs, benchmark, size, slack, share, id_column, text_column, item_column, item_text_column)
    out = rows.join(small(facts, SMALL_BYTES), "row", "left")
    return out.select(F.col("id").alias(id_column), F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                      F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a window of any item."""
    keyed = docs.select(F.struct(F.col(id_column).cast("long").alias("id"), F.xxhash64(F.col(text_column).cast("string")).alias("text_hash")).alias("key"),
                        F.col(text_column).alias("text"))
    rows, facts = _hits(keyed, benchmark, WINDOW_WORDS, 0, 1.0, "key", "text", "item_id", "text")
    hit = rows.join(small(facts.select("row"), SMALL_BYTES), "row", "left_semi")
    return without(docs, hit.select("id.*").distinct(), id_column, text_column)
