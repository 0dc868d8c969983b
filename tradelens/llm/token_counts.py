"""Token counts under a unigram vocabulary, without building the tokens.

A unigram tokenizer cuts a word into the pieces with the largest sum of scores.
To count them it is enough to carry, for every position of the word, the best
score that reaches it and the number of pieces on that path. An Aho-Corasick
automaton finds all pieces in one pass over the word.

The rules are those of unigram tokenizers with byte fallback, so counts equal
theirs: among equal scores the piece that begins first wins; a character
without a piece of its own costs ten below the lowest score, and one token for
each of its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.words import text_groups

SPACE = "▁"  # stands before each word
CACHED_WORDS = 400_000


def read_pieces(path: str) -> list[tuple[str, float]]:
    """The pieces of a SentencePiece model that stand for text, with scores."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    special = lambda i: model.is_unknown(i) or model.is_control(i) or model.is_unused(i) or model.is_byte(i)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size()) if not special(i)]


class PieceCounter:
    """Counts pieces word by word; counts of recent words are kept."""

    def __init__(self, pieces: list[tuple[str, float]]):
        import ahocorasick

        self.matches = ahocorasick.Automaton()
        for piece, score in pieces:
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min(score for _, score in pieces) - 10.0
        self.single = {piece for piece, _ in pieces if len(piece) == 1}
        self.recent: dict[bytes, int] = {}
        self.older: dict[bytes, int] = {}

    def count_word(self, word: str) -> int:
        """Tokens of a word. The sign for a space starts a new word."""
        return sum(self._best(SPACE + part) for part in word.removeprefix(SPACE).split(SPACE))

    def _best(self, text: str) -> int:
        # Per position: the best score that reaches it and its number of pieces.
        scores, pieces = [0.0] + [None] * len(text), [0] * (len(text) + 1)
        strange = [i for i, c in enumerate(text) if c not in self.single]
        # Matches come by their end, those that begin first before the others.
        for last, (length, score) in self.matches.iter(text):
            while strange and strange[0] < last:
                self._pass(text, strange.pop(0), scores, pieces)
            end = last + 1
            score += scores[end - length]
            best = scores[end]
            if best is None or score > best:
                scores[end], pieces[end] = score, pieces[end - length] + 1
        for i in strange:
            self._pass(text, i, scores, pieces)
        return pieces[-1]

    def _pass(self, text: str, i: int, scores: list, pieces: list) -> None:
        """Step over a character that is no piece by itself."""
        score = scores[i] + self.unknown
        if scores[i + 1] is None or score > scores[i + 1]:
            scores[i + 1], pieces[i + 1] = score, pieces[i] + len(text[i].encode())

    def count(self, text: bytes) -> tuple[int, int]:
        """Words and tokens of a UTF-8 text."""
        words, recent = text.split(), self.recent
        counts = list(map(recent.get, words))
        if None in counts:
            for i, n in enumerate(counts):
                if n is None:
                    word = words[i]
                    counts[i] = recent[word] = recent.get(word) or self.older.get(word) or self.count_word(word.decode())
            if len(recent) > CACHED_WORDS:
                self.recent, self.older = {}, recent
        return len(words), sum(counts)


_counters: dict[str, PieceCounter] = {}


def _count(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _counters:
            _counters[path] = PieceCounter(read_pieces(path))
        for batch in batches:
            for at, texts in text_groups(batch.column("text")):
                n_words, n_tokens = zip(*map(_counters[path].count, texts))
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(at, len(texts)), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())],
                                                 ["id", "n_words", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, vocabulary_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id, ``n_words`` and ``n_tokens`` of every row, over whole texts.

    ``vocabulary_path`` is a SentencePiece model that the executors can read;
    its pieces and scores serve as the unigram vocabulary. Words are parted at
    spaces, tabs and line ends. A null text has no tokens. Other columns are
    left out. No row moves: the work is one pass over the texts.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(_count(vocabulary_path), "id long, n_words long, n_tokens long").withColumnRenamed("id", id_column)
