"""Token alignment, fingerprints and ranked search against brute force on small rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from tradelens.llm import alignment, fingerprints, ranked_search

SCHEMA = "doc_id long, text string, id string, part int, score int"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, ties, nulls, an empty and a long text, special
    characters, and rows without an id; other columns have clashing names."""
    r = random.Random(11)
    words = ["".join(r.choices("abcdeé日", k=r.randint(1, 6))) for _ in range(200)]
    text = lambda n: " ".join(r.choices(words, k=n))
    texts = [text(80), text(80), None, "", " ", "\n\n", "One, one ONE", "tie a", "tie a", "tie b", "<|endoftext|> </s> <0x0A>", "a▁b", "x\x00y 🙂", text(20_000),
             *(text(r.randint(1, 60)) + "\n" + text(r.randint(0, 60)) for _ in range(30))]
    out = [(i * 3, t, "x", 1, 2) for i, t in enumerate(texts)]
    return [*out, (None, texts[0], "x", 1, 2), (None, None, "x", 1, 2)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabularies():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.mark.parametrize("steps", [1, 3, 256])
def test_merged_ends_give_all_overlaps(steps):
    r = random.Random(steps)
    for _ in range(60):
        size = r.randint(1, 300)
        a, b = ([i for i in range(1, size) if r.random() < share] + [size] for share in (r.random(), r.random()))
        spans = [list(zip([0, *ends], ends)) for ends in (a, b)]
        overlaps = [(i, j) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1]) if max(s, t) < min(e, f)]
        both = sorted(set(a) & set(b))
        link_a, link_b, group_a, group_b = alignment.merge_ends(np.array(a), np.array(b), steps)
        assert list(zip(link_a.tolist(), link_b.tolist())) == overlaps
        assert [(a.index(e) + 1, b.index(e) + 1) for e in both] == list(zip(group_a.tolist(), group_b.tolist()))


def test_token_alignment(docs, none, rows):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    byte_level, pieces = vocabularies()
    first = Tokenizer.from_file(byte_level)
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=pieces)
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    linked, found = Counter(), []
    for i, text, *_ in rows:
        a = [(t, bytes(byte_of[c] for c in first.id_to_token(t))) for t in (first.encode(" " + text, add_special_tokens=False).ids if text else [])]
        b = [(t, bytes([int(p[3:5], 16)]) if second.is_byte(t) else p.replace("▁", " ").encode()) for t in second.encode(text or "") for p in [second.id_to_piece(t)]]
        whole = b" " + (text or "").encode()
        if b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            a, b = [], []
        ends = [np.cumsum([len(t) for _, t in side]).tolist() for side in (a, b)]
        links = []
        j = 0
        for k, end in enumerate(ends[0]):  # a walk over both sides' tokens
            start = end - len(a[k][1])
            while j and ends[1][j - 1] > start:
                j -= 1
            while j < len(b) and ends[1][j] - len(b[j][1]) < end:
                if ends[1][j] > start:
                    links.append((a[k][0], b[j][0]))
                j += 1
        linked.update(links)
        groups, at = [], [0, 0]
        for end in sorted(set(ends[0]) & set(ends[1])):
            stop = [side.index(end) + 1 for side in ends]
            groups.append("|".join(",".join(str(t) for t, _ in side[s:e]) for side, s, e in zip((a, b), at, stop)))
            at = stop
        found.append((i, len(a), len(b), groups, links))
    most = Counter()
    for (_, b), n in linked.items():
        most[b] = max(most[b], n)
    want = [(i, n_a, n_b, len(groups), len(links), sum(linked[x] == most[x[1]] for x in links), sum(linked[x] for x in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for i, n_a, n_b, groups, links in found]
    got = [tuple(r) for r in alignment.align_tokens(docs, byte_level, pieces).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert sum(n == 0 for _, n, *_ in want) == 4  # the nulls, the empty text, and the one with the sign for a space
    assert alignment.align_tokens(none, byte_level, pieces).count() == 0


def test_fingerprints_add_up_over_paragraphs():
    a, b, c = b"first one", "zwölf Boxkämpfer".encode(), b""
    prints = lambda *texts: fingerprints.fingerprints(list(texts))
    whole, turned, part, rest, other = prints(a + b"\n" + b + b"\n" + c, c + b"\n" + b + b"\n" + a, a + b"\n" + b, c, a + b"\n" + b + b"\n" + b"x")
    assert (whole == turned).all() and (whole - rest == part).all() and (part + rest == whole).all()
    assert (whole != other).any() and (prints(a + b"\n" + a)[0] == 2 * prints(a)[0]).all()
    assert (np.concatenate([prints(t) for t in (a, b, c)]) == prints(a, b, c)).all()


def test_document_fingerprints(spark, docs, none, rows):
    got = fingerprints.fingerprint_documents(docs).collect()
    of = lambda text: fingerprints.fingerprints([text.encode()])
    with_id = sorted((r for r in rows if r[0] is not None), key=lambda r: r[0])
    by_id = {r.id: r for r in got if r.id is not None}
    assert len(got) == len(rows) and len(by_id) == len(with_id)
    for row, after in zip(with_id, with_id[1:]):
        text, following, r = row[1] or "", after[1] or "", by_id[row[0]]
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert r.fingerprint == of(text).tobytes() and r.edited_fingerprint == of(edited).tobytes()
        assert r.near_edited == pytest.approx(float(fingerprints.likeness(of(text), of(edited))[0]))
        assert r.near_next == pytest.approx(float(fingerprints.likeness(of(text), of(following))[0]))
    long = [r for r in got if r.n_chars > 100]
    assert np.mean([r.near_edited for r in long]) > np.mean([r.near_next for r in long]) + 0.2
    assert fingerprints.fingerprint_documents(none).count() == 0
    alone = fingerprints.fingerprint_documents(spark.createDataFrame([(1, "abcd")], "doc_id long, text string")).collect()
    assert [(r.edited_sha256, r.near_next) for r in alone] == [(hashlib.sha256(b"abab").hexdigest(), 1.0)]


def brute_force_search(rows, queries, k):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counted = [(i, Counter(words(text))) for i, text, *_ in rows]
    documents, length = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    holding = Counter(w for _, c in counted for w in c)
    out = []
    for name, text in queries:
        scores = []
        for i, c in counted:
            m = 75 + 25 * c.total() * documents // length
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m)) for w in words(text) if c[w])
            scores.append((-score, i is None, i))
        out += [(name, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(s for s in scores if s[0])[:k], 1)]
    return out


@pytest.mark.parametrize("k", [1, 20])
def test_ranked_search(spark, docs, none, rows, k, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 300)  # more than one pass
    queries = [("a", rows[0][1]), ("b", "ONE one"), ("c", "tie"), ("d", None), ("e", "?!"), ("f", "nowhere"), (None, rows[20][1])]
    table = spark.createDataFrame([*queries, queries[1]], "item_id string, text string")
    got = [tuple(r) for r in ranked_search.search(docs, table, k).collect()]
    assert sorted(got, key=str) == sorted(brute_force_search(rows, queries, k), key=str)
    assert ranked_search.search(none, table).count() == 0 and ranked_search.search(docs, table.limit(0)).count() == 0
