"""Words of whole texts as arrays of 64-bit hashes.

A word is a run of bytes other than space and the five ASCII controls from
tab to carriage return, the same split as ``[^\\x20\\x09-\\x0D]+``. Hashes of
words and of word sequences are polynomials over prefix sums (wrapping 64-bit
arithmetic), so every sequence of a text is hashed in a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 18  # text hashed at once: small enough for the CPU's caches
GROUP_BYTES = 1 << 21  # texts put together for one round of array operations

_BYTE_VALUES = np.random.default_rng(20_240_229).integers(1, 1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_BASE = 0x9E3779B97F4A7C13
_WORD_BASES = (0xD6E8FEB86659FD93, 0xA0761D6478BD642B)
_IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_cache: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _power_pair(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` or more powers of ``base`` and of its inverse modulo 2^64."""
    have = _cache.get(base)
    if have is None or len(have[0]) < n:
        have = _powers(base, n + PIECE_BYTES), _powers(pow(base, -1, 1 << 64), n + PIECE_BYTES)
        if n <= 2 * GROUP_BYTES:
            _cache[base] = have
    return have


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _pieces(text: bytes) -> Iterator[tuple[int, bytes]]:
    at = 0
    while at < len(text):
        end = at + PIECE_BYTES
        while end < len(text) and not _IS_SPACE[text[end]]:
            end += 1
        yield at, text[at:end]
        at = end


def hash_words(text: bytes, prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, ...]:
    """For each word of a UTF-8 text, in order: its first byte and its hash,
    then for each length in ``prefixes`` the hash of its first bytes."""
    out = [[np.empty(0, np.int64)]] + [[np.empty(0, np.uint64)] for _ in range(1 + len(prefixes))]
    for at, piece in _pieces(text):
        data = np.frombuffer(piece, np.uint8)
        space = np.ones(len(data) + 2, bool)
        space[1:-1] = _IS_SPACE[data]
        edges = np.flatnonzero(space[1:] != space[:-1])
        starts, ends = edges[::2], edges[1::2]
        up, down = _power_pair(_BYTE_BASE, len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
        before, scale = sums[starts], down[starts]
        out[0].append(starts + at)
        out[1].append(mix((sums[ends] - before) * scale))
        for hashes, length in zip(out[2:], prefixes):
            hashes.append(mix((sums[np.minimum(ends, starts + length)] - before) * scale))
    return tuple(np.concatenate(x) for x in out)


def text_groups(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """An Arrow text column as lists of about two megabytes, each with the
    position of its first text. A null text is an empty one."""
    values, at, group, size = texts.cast(pa.binary()).to_pylist(), 0, [], 0
    for i, value in enumerate(values):
        group.append(value or b"")
        size += len(group[-1])
        if size >= GROUP_BYTES:
            yield at, group
            at, group, size = i + 1, [], 0
    if group:
        yield at, group


class Words:
    """The word hashes of several texts, one after the other. Text ``i`` has
    the words from ``offsets[i]`` to ``offsets[i + 1]``."""

    def __init__(self, texts: list[bytes]):
        firsts, self.hashes = hash_words(b"\n".join(texts))
        bounds = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
        self.offsets = np.searchsorted(firsts, bounds)
        self._sums: dict[int, np.ndarray] = {}

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def _prefix(self, salt: int) -> tuple[np.ndarray, np.ndarray]:
        up, down = _power_pair(_WORD_BASES[salt], len(self.hashes) + 1)
        if salt not in self._sums:
            sums = np.zeros(len(self.hashes) + 1, np.uint64)
            np.cumsum(self.hashes * up[: len(self.hashes)], out=sums[1:])
            self._sums[salt] = sums
        return self._sums[salt], down

    def sequences(self, starts: np.ndarray, ends: np.ndarray, salt: int = 0) -> np.ndarray:
        """The hash of the words from each start to before each end."""
        sums, down = self._prefix(salt)
        return mix((sums[ends] - sums[starts]) * down[starts])

    def all_sequences(self, size: int) -> np.ndarray:
        """The hash of every ``size`` consecutive words, text bounds ignored."""
        sums, down = self._prefix(0)
        n = max(0, len(sums) - size)
        return mix((sums[size:] - sums[:n]) * down[:n])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    if len(values) < width:
        return values[:0]
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[:-step], out[step:])
        have += step
    return out
