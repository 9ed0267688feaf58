"""Aligned tokens against a plain version that compares all tokens of a text."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ingestkit.llm import alignment
from ingestkit.llm.token_files import default_tokenizer

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], alignment.PIECE_FILE)


def byte_of():
    """Character of a byte-level vocabulary -> byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def spans(pieces):
    at, found = 0, []
    for i, piece in pieces:
        found.append((i, at, at + len(piece)))
        at += len(piece)
    return found


def plain_tokens(text):
    import sentencepiece
    from tokenizers import Tokenizer

    tokenizer, table = Tokenizer.from_file(default_tokenizer()), byte_of()
    tokenizer.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    if not text:
        return [], []
    a = [(i, bytes(table[c] for c in tokenizer.id_to_token(i))) for i in tokenizer.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()) for i in model.encode(text)]
    if any(b"".join(p for _, p in side) != (" " + text).encode() for side in (a, b)):
        return [], []
    return spans(a), spans(b)


def plain_rows(texts):
    tokens, links, counts = [plain_tokens(t) for t in texts], [], Counter()
    for a, b in tokens:
        links.append([(i, j) for i, s, e in a for j, s2, e2 in b if s < e2 and s2 < e])
        counts.update(links[-1])
    highest = Counter()
    for (_, j), n in counts.items():
        highest[j] = max(highest[j], n)
    rows = []
    for (a, b), found in zip(tokens, links, strict=True):
        groups, start = [], 0
        for end in sorted({e for *_, e in a} & {e for *_, e in b}):
            groups.append("|".join(",".join(str(i) for i, s, _ in side if start <= s < end) for side in (a, b)))
            start = end
        sha = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        best = sum(counts[p] == highest[p[1]] for p in found)
        rows.append((len(a), len(b), len(groups), len(found), best, sum(counts[p] for p in found), sha))
    return rows, counts


ODD = [
    None, "", " ", "\n", "a", " a", "a ", "a  b", "a\nb", "a \n b", "\ta", "a▁b", "<s> x</s> <|endoftext|>", " x", "é ﬁ",
    "\U0001f600\U0001f600 x", "don't 12,5 %%% ###", "x" * 500, "\nfirst\n\nsecond", "the the the the", "the the the the",
]


def random_texts(seed, n):
    rng = random.Random(seed)
    words = ["the", "thing,", "Straße", "erly.", "unbelievable", "12.50", "漢字", "ing", "tokenise", "A-b", "***", "\nnew", "x\ty"]
    return [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(n)]


@pytest.mark.parametrize("postings", [alignment.BLOCK_POSTINGS, 5])
def test_alignment_equals_comparing_all_tokens(spark, make_docs, monkeypatch, postings):
    monkeypatch.setattr(alignment, "BLOCK_POSTINGS", postings)
    texts = ODD + random_texts(5, 60)
    docs = make_docs(texts).repartition(3).withColumn("block", F.lit("clash"))
    index = alignment.index_pairs(docs, default_tokenizer(), PIECES)
    pairs = alignment.score_pairs(index)
    got = {r["key"]: tuple(r[c] for c in (*alignment.COUNTS, "n_best", "count_sum", "groups_sha256")) for r in alignment.document_scores(index, pairs).collect()}
    want, counts = plain_rows(texts)
    assert got == dict(enumerate(want))
    assert {(r["a"], r["b"]): r["n_links"] for r in pairs.collect()} == dict(counts)
    nothing = alignment.index_pairs(make_docs([]), default_tokenizer(), PIECES)
    assert alignment.document_scores(nothing, pairs).count() == 0


def test_bitmaps_round_trip_in_both_forms():
    rng = np.random.default_rng(2)
    for size, n in ((60_000, 3), (60_000, 40_000), (9, 9), (1, 1)):
        docs = np.sort(rng.choice(size, n, replace=False))
        plane = alignment.pack(docs, size)
        assert alignment.unpack(plane).tolist() == docs.tolist() and alignment.popcount(plane) == n
