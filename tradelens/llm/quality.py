"""Document quality from weak labels.

Several labellers look at each document: simple rules that fire on insults,
symbols, capitals, repetition or poor vocabulary, and reviewers who have judged
some of the documents. None is right everywhere, and they overlap.
Expectation-maximisation estimates from all documents how often each labeller
says what of documents that should go and of those that should stay. The
resulting probabilities are the labels that a linear scorer learns from, over
hashed words, word beginnings and text statistics. The scorer then judges every
document, also those on which no labeller has a say.

Documents on which no labeller has a say are labelled by their words: a first
scorer, which learns from reviewed documents, gives their probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import eq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.frames import identified, join_on_identity
from tradelens.llm.words import hash_words, mix, text_groups
from tradelens.session import cut_lineage

# Training rows are a random sample of so many documents of either kind, half of
# them reviewed, so the scorer trains in bounded memory. They weigh as much as the
# documents they stand for. Everything else covers all documents.
TRAINING_ROWS = 10_000
REVIEWERS_RIGHT = 0.98  # prior belief, which the documents can change
SHARE_TO_DROP = 0.2  # of all documents, where reviews don't show both kinds
SLICE_FEATURES = 500_000  # of the training rows at a time, while the scorer learns
REPEATS_WITHIN = 1000  # words: long texts repeat most of theirs, however good they are

# Common English insults.
INSULTS = frozenset(b"bastard clown creep disgusting dumb fool freak garbage idiot imbecile jerk loser moron morons pathetic scum scumbag stupid "
                    b"trash ugly useless vermin worthless".split())

RULES = ("insults", "symbols", "capitals", "repeats", "few_words")
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))
_NOT_SYMBOLS = bytes(c for c in range(256) if chr(c).isalnum() or c >= 128 or c <= 32 or chr(c) in ".,;:?'\"()-")
_NOT_CAPITALS = bytes(c for c in range(256) if not 65 <= c <= 90)
_NOT_LETTERS = bytes(c for c in range(256) if not (65 <= c <= 90 or 97 <= c <= 122))


def statistics(text: bytes) -> tuple[float, ...]:
    """Of a text: shares of symbols among its bytes, capitals among letters A
    to Z, words that repeat the one before, and words that occurred already in
    the same thousand."""
    words = text.split()
    n = max(1, len(words))
    different = sum(len(set(words[i : i + REPEATS_WITHIN])) for i in range(0, len(words), REPEATS_WITHIN))
    return (len(text.translate(None, _NOT_SYMBOLS)) / max(1, len(text)),
            len(text.translate(None, _NOT_CAPITALS)) / max(1, len(text.translate(None, _NOT_LETTERS))),
            sum(map(eq, words, words[1:])) / n, 1 - different / n if len(words) >= 20 else 0.0)


def insults(text: bytes) -> int:
    """Number of different insults in a text."""
    return len(INSULTS.intersection(text.translate(_LOWER).split()))


_FIRES_FROM = np.array([2, 0.05, 0.4, 0.25, 0.7])


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in text_groups(batch.column("text")):
            fires = np.array([(insults(t), *statistics(t)) for t in texts]) >= _FIRES_FROM
            yield pa.RecordBatch.from_arrays([batch.column("id").slice(at, len(texts)), batch.column("text_hash").slice(at, len(texts)),
                                              pa.array(fires @ (1 << np.arange(len(RULES))), pa.int64())], ["id", "text_hash", "rules"])


@dataclass
class LabelModel:
    """What the labellers say of documents to drop and to keep: for each
    labeller, the probability that it says keep (0) or drop (1), given either.
    A labeller without a say (-1) is no evidence: a rule that does not fire has
    found nothing wrong of its own kind, no more."""

    prior: float
    outcomes: np.ndarray  # labeller, outcome, (keep, drop)

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """The probability that a document should go, for rows of outcomes."""
        log = np.tile(np.log([1 - self.prior, self.prior]), (len(patterns), 1))
        for says, outcomes in zip(patterns.T, self.outcomes):
            log += np.where(says[:, None] < 0, 0, np.log(outcomes[np.maximum(says, 0)]))
        return 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -50, 50)))


def fit_label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> LabelModel:
    """Expectation-maximisation over distinct patterns of outcomes and the
    number of documents with each. The last labeller is the reviewers.

    It starts from what reviewers say and, where they are silent, from whether
    any rule objects. Reviewers are believed to be right in most cases, which
    counts as much as all that they say. The share of documents to drop is that
    among reviewed ones: where all labellers are silent it can't be learnt.

    Reviews that don't show both kinds, or none at all, say nothing of that
    share, nor of how often rules err. Then a fixed share is assumed, and the
    first estimate stays, as more rounds would only wash the objections out. A
    document to which nobody objects is then more likely to be good.
    """
    reviews = patterns[:, -1]
    drop = np.where(reviews >= 0, np.where(reviews == 1, 0.95, 0.05), np.where((patterns == 1).any(axis=1), 0.9, 0.05))
    reviewed = counts * (reviews >= 0)
    both = reviewed[reviews == 0].sum() > 0 and reviewed[reviews == 1].sum() > 0
    belief = np.full((len(patterns.T), 2, 2), 0.1)
    belief[-1] += reviewed.sum() / 2 * np.array([[REVIEWERS_RIGHT, 1 - REVIEWERS_RIGHT], [1 - REVIEWERS_RIGHT, REVIEWERS_RIGHT]])
    for _ in range(rounds if both else 1):
        weights = np.stack([(1 - drop) * counts, drop * counts], 1)
        total = weights.sum(axis=0)
        share = float((drop * reviewed).sum() / reviewed.sum()) if both else SHARE_TO_DROP
        said = belief + np.array([[weights[says == outcome].sum(axis=0) for outcome in (0, 1)] for says in patterns.T])
        # Rules never say keep: what they say is measured against all documents.
        asked = np.where((patterns == 0).any(axis=0)[:, None], said.sum(axis=1), total + 0.2)
        model = LabelModel(min(max(share, 1e-6), 1 - 1e-6), said / asked[:, None])
        drop = model.posterior(patterns)
    return model


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of several texts, with repeats, and the text of each:
    words without case and punctuation, their first four and five bytes, and
    the level of each text statistic."""
    firsts, *hashes = hash_words(b"\n".join(t.translate(_LOWER) for t in texts), (4, 5))
    owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), firsts, side="right")
    found = [mix(h + np.uint64(salt)) for salt, h in enumerate(hashes)]
    levels = np.floor(np.array([statistics(t) for t in texts]) * 10).astype(np.uint64)
    found.append(mix(levels + np.uint64(1000) * np.arange(1, len(RULES), dtype=np.uint64)).ravel())
    return np.concatenate(found) >> np.uint64(32), np.concatenate([owner] * len(hashes) + [np.repeat(np.arange(len(texts)), len(RULES) - 1)])


def _training_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in text_groups(batch.column("text")):
            found, owner = features(texts)
            pairs = np.unique(owner.astype(np.uint64) << np.uint64(32) | found)  # a feature counts once a text
            ends = np.searchsorted(pairs >> np.uint64(32), np.arange(len(texts) + 1, dtype=np.uint64))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array((pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)))
            known = [batch.column(name).slice(at, len(texts)) for name in ("drop", "known_by", "weight")]
            yield pa.RecordBatch.from_arrays([*known, lists], ["drop", "known_by", "weight", "features"])


def telling_features(rows: DataFrame, n: int, n_bad: int) -> np.ndarray:
    """The features whose share differs clearly (by four standard errors)
    between the ``n_bad`` documents to drop and the others of ``n``, sorted.
    Spark counts them, as the words of long texts can be many."""
    seen = rows.select(F.explode("features").alias("feature"), (F.col("drop") > 0.5).cast("int").alias("bad"))
    seen = seen.groupBy("feature").agg(F.count("*").alias("n"), F.sum("bad").alias("bad"))
    rate = (F.col("n") + 1) / (n + 2)
    error = F.sqrt(rate * (1 - rate) * (1 / n_bad + 1 / (n - n_bad)))
    clear = seen.where(F.abs(F.col("bad") / n_bad - (F.col("n") - F.col("bad")) / (n - n_bad)) > 4 * error)
    return np.sort(clear.select("feature").toArrow()["feature"].to_numpy().astype(np.uint64))


def _columns(keys):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.append(keys.value.astype(np.int64), -1)  # no feature is negative
        for batch in batches:
            found = [np.asarray(r.values, np.int64) for r in batch.column("features")]
            places = [np.searchsorted(known[:-1], f) for f in found]
            rows = [at[known[at] == f] for at, f in zip(places, found)]
            columns = pa.array([r.astype("<u4").tobytes() for r in rows], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("drop"), batch.column("weight"), columns], ["drop", "weight", "columns"])

    return run


@dataclass
class LinearScorer:
    """A weight for some hashed features and a constant."""

    keys: np.ndarray
    weights: np.ndarray
    constant: float

    def score(self, found: np.ndarray) -> float:
        """Log-odds that a text with these sorted features should go."""
        return self.constant + float(self.weights[np.isin(self.keys, found, assume_unique=True)].sum())

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Log-odds that each text should go. A feature counts once a text."""
        out = np.full(len(texts), self.constant)
        if len(self.keys):
            found, owner = features(texts)
            at = np.minimum(np.searchsorted(self.keys, found), len(self.keys) - 1)
            hit = self.keys[at] == found
            pairs = np.unique(owner[hit] * len(self.keys) + at[hit])
            np.add.at(out, pairs // len(self.keys), self.weights[pairs % len(self.keys)])
        return out


def constant_scorer(drop: bool) -> LinearScorer:
    """Says the same of every text, where nothing tells documents apart."""
    return LinearScorer(np.empty(0, np.uint64), np.empty(0), 5.0 if drop else -5.0)


def fit_scorer(keys: np.ndarray, columns: np.ndarray, ends: np.ndarray, drop: np.ndarray, weight: np.ndarray, rounds: int = 300, penalty: float = 1e-5) -> LinearScorer:
    """Logistic regression of the probabilities ``drop`` on the features
    ``keys``, by gradient descent with a step size for each feature. Row ``i``
    has the features at the positions ``columns[ends[i]:ends[i + 1]]``. The rows
    are gone through in slices, so little memory is used beside them."""
    share = weight / weight.sum()
    cuts = np.unique([0, *np.searchsorted(ends, np.arange(0, ends[-1], SLICE_FEATURES)), len(drop)])
    weights, squares = np.zeros(len(keys) + 1), np.full(len(keys) + 1, 1e-12)  # the last one is the constant
    for _ in range(rounds):
        gradient = penalty * weights
        for first, last in zip(cuts, cuts[1:]):
            own, sizes = columns[ends[first] : ends[last]], np.diff(ends[first : last + 1])
            sums = np.concatenate([[0], np.cumsum(weights[own])])
            margin = np.diff(sums[ends[first : last + 1] - ends[first]]) + weights[-1]
            error = share[first:last] * (1 / (1 + np.exp(-np.clip(margin, -50, 50))) - drop[first:last])
            gradient[:-1] += np.bincount(own, np.repeat(error, sizes), len(keys))
            gradient[-1] += error.sum()
        squares += gradient**2
        weights -= 0.2 * gradient / np.sqrt(squares)
    return LinearScorer(keys, weights[:-1], float(weights[-1]))


def _scored(scorer):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_groups(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(at, len(texts)), batch.column("text_hash").slice(at, len(texts)),
                                                  pa.array(scorer.value.scores(texts))], ["id", "text_hash", "score"])

    return run


_LABELLED = "drop double, known_by string, weight double"


def _judged(scorer):
    """Labels from the features of documents on which no labeller has a say."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = np.array([scorer.value.score(np.asarray(r.values, np.uint64)) for r in batch.column("features")])
            unknown = np.array(batch.column("known_by").to_pylist()) == "nobody"
            drop = np.where(unknown, 1 / (1 + np.exp(-np.clip(odds, -50, 50))), batch.column("drop").to_numpy())
            yield batch.set_column(0, "drop", pa.array(drop))

    return run


def _fit(rows: DataFrame, even: bool = False) -> LinearScorer | None:
    """A scorer that learns from labelled features, or none if all documents
    are of one kind. ``even``: those to drop and to keep weigh the same in total."""
    n, n_bad = rows.agg(F.count("*"), F.count(F.when(F.col("drop") > 0.5, 1))).first()
    if n_bad in (0, n):
        return None
    keys = telling_features(rows, n, n_bad)
    shared = rows.sparkSession.sparkContext.broadcast(keys)
    found = rows.mapInArrow(_columns(shared), "drop double, weight double, columns binary").toArrow()
    found = found.sort_by([("columns", "ascending"), ("drop", "ascending"), ("weight", "ascending")])  # the same order in every run
    drop, weight = found["drop"].to_numpy(), found["weight"].to_numpy()
    if even:
        weight = np.where(drop > 0.5, 1 / n_bad, 1 / (n - n_bad))
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(found["columns"]).to_numpy().astype(np.int64) // 4)])
    # Rows lie one after the other in Arrow's memory, where they can be read without a copy.
    chunks = [np.frombuffer(c.buffers()[2], "<u4") for c in found["columns"].chunks]
    del found
    scorer = fit_scorer(keys, chunks[0] if len(chunks) == 1 else np.concatenate(chunks), ends, drop, weight)
    del chunks
    pa.default_memory_pool().release_unused()  # else the driver keeps what the rows took
    return scorer


def train(docs: DataFrame, reviews: DataFrame, training_rows: int = TRAINING_ROWS) -> LinearScorer:
    """A scorer for ``docs`` (see :func:`tradelens.llm.frames.identified`) and
    ``reviews``, with ``id`` and ``drop``: what reviewers say of some of them."""
    votes = docs.mapInArrow(_votes, "id long, text_hash long, rules long")
    reviews = reviews.where("id is not null").groupBy("id").agg(F.max(F.col("drop").cast("int")).alias("review"))
    votes = votes.join(reviews, "id", "left").withColumn("review", F.coalesce("review", F.lit(-1)))
    votes = cut_lineage(votes, "votes")
    patterns = votes.groupBy("rules", "review").count().collect()  # at most 96
    if not patterns:
        return constant_scorer(drop=False)
    outcomes = np.array([[*(1 if p["rules"] >> i & 1 else -1 for i in range(len(RULES))), p["review"]] for p in patterns])
    posterior = fit_label_model(outcomes, np.array([p["count"] for p in patterns], float)).posterior(outcomes)
    kinds = Counter()
    for p, d in zip(patterns, posterior):
        kinds[p["review"] >= 0, bool(d > 0.5)] += p["count"]
    most = training_rows // len({reviewed for reviewed, _ in kinds})
    said = [(p["rules"], p["review"], float(d), max(1.0, kinds[p["review"] >= 0, bool(d > 0.5)] / most)) for p, d in zip(patterns, posterior)]
    labels = F.broadcast(votes.sparkSession.createDataFrame(said, "rules long, review int, drop double, weight double"))
    labelled = votes.join(labels, ["rules", "review"])
    order = F.xxhash64(F.lit(7), "id", "text_hash")
    known_by = F.when(F.col("review") >= 0, "reviewers").when(F.col("rules") > 0, "rules").otherwise("nobody").alias("known_by")
    samples = [labelled.where(((F.col("review") >= 0) == reviewed) & ((F.col("drop") > 0.5) == drop)).select("id", "text_hash", "drop", known_by, "weight")
               .distinct().orderBy(order).limit(most) for reviewed, drop in sorted(kinds)]
    sample = cut_lineage(reduce(DataFrame.union, samples), "training-rows")
    rows = join_on_identity(docs, sample, "inner").select("text", "drop", "known_by", "weight")
    rows = cut_lineage(rows.mapInArrow(_training_features, f"{_LABELLED}, features array<long>"), "training-features")
    first = _fit(rows.where("known_by = 'reviewers'"), even=True)
    if first:
        shared = rows.sparkSession.sparkContext.broadcast(first)
        rows = cut_lineage(rows.mapInArrow(_judged(shared), f"{_LABELLED}, features array<long>"), "judged-rows")
    # Where all documents are of one kind by what is known of each, so is every verdict.
    return _fit(rows) or constant_scorer(drop=rows.where("drop > 0.5").count() > 0)


def quality_scores(docs: DataFrame, reviews: DataFrame, id_column: str = "doc_id", text_column: str = "text", training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``id``, ``text_hash`` and ``score`` of every document row: the log-odds
    that it should go; above zero it is rejected.

    ``reviews`` has ``id`` and ``drop`` (boolean) for some of the documents, or
    no rows. A null text is an empty one. Rows without an id are scored like
    any other; reviews don't reach them. Where reviews of one id differ, the
    one that objects counts.
    """
    docs = identified(docs, id_column, text_column)
    scorer = docs.sparkSession.sparkContext.broadcast(train(docs, reviews, training_rows))
    return docs.mapInArrow(_scored(scorer), "id long, text_hash long, score double")
