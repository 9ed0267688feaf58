"""Which tokens of two tokenizers stand for the same text, learned from how they overlap in a corpus.

Two tokens are linked where they cover a common byte.  For each pair of token ids an inverted index
holds which documents link them, as compressed bitmaps.  How often a document does so is kept in
planes: plane ``k`` has the documents whose number of links has bit ``k`` set.  The union of a pair's planes,
popcounted, gives its documents; their popcounts, doubled from plane to plane, give its links.  Through
the same bitmaps each pair's score goes back to the documents.

The index comes in blocks of documents, so that every step works on a bounded number of postings.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.llm.shared import stored, table
from ingestkit.llm.token_files import chunks, default_tokenizer, encoder, gather, words_of

PIECE_FILE = "piece_bpe_32k.model"
BLOCK_DOCS = 1 << 16
BLOCK_POSTINGS = 4_000_000
SPACE = "▁"
LIMIT = 64 << 20  # bytes of remembered words
ALIGNERS: dict[tuple[str, str], "Aligner"] = {}


@dataclass
class Units:
    """Tokens of different stretches of text, aligned: per stretch the counts, the links as pairs of
    ids in one array, and the groups as text."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    pairs: np.ndarray
    texts: np.ndarray


class Aligner:
    """Aligns a byte-level tokenizer (a) with a sentence-piece one (b).

    Neither joins a word with what stands before its space or line feed, so texts are aligned word
    by word.  Texts with other white space between words are aligned whole.
    """

    def __init__(self, byte_path: str, piece_path: str):
        import sentencepiece

        self.a = encoder(byte_path)
        names = self.a.tokenizer.get_vocab()
        self.a_bytes = np.zeros(max(names.values()) + 1, np.int64)
        for name, i in names.items():
            self.a_bytes[i] = len(name)  # a character for each byte
        self.model = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(re.search(f"[^{SPACE}]{SPACE}|\\n", piece) for piece in pieces):
            raise ValueError(f"{piece_path}: pieces that reach over words cannot be aligned word by word")
        self.pieces = [
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace(SPACE, " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self.b_bytes = np.array([len(piece) for piece in self.pieces])
        self.b: dict[str, bytes] = {}
        self.size = 0
        # each id as text, followed by what separates it from the next
        sides = [f"{i}{mark}" for mark in ",|;" for i in range(len(self.a_bytes))], [f"{i}{mark}" for mark in ",|;" for i in range(len(pieces))]
        self.names = [np.array(side, object) for side in sides]

    def _spells(self, ids: list[int], text: str) -> bool:
        return b"".join([self.pieces[i] for i in ids]) == text.encode()

    def _learn(self, words: list[str]) -> None:
        """Remember the words' ids of tokenizer b; none where a word cannot stand alone."""
        if self.size > LIMIT:
            self.b.clear()
            self.size = 0
        new = [word for word in words if word not in self.b]
        for word, ids in zip(new, self.model.encode(new, num_threads=1), strict=True):
            if word[:1] == "\n":
                ids, spelt = ids[1:], word  # without the space that the model adds
            else:
                spelt = " " + word
            known = self.b[word] = array("I", ids if self._spells(ids, spelt) else []).tobytes()
            self.size += len(word) + len(known) + 160

    def _whole(self, text: str) -> tuple[bytes, bytes]:
        """Both tokenizers' ids of a text after a space; none if either spells something else."""
        a, b = self.a.whole(" " + text), self.model.encode(text)
        same = self._spells(b, " " + text) and self.a_bytes[np.frombuffer(a, np.uint32)].sum() == len(text.encode()) + 1
        return (a, array("I", b).tobytes()) if same else (b"", b"")

    def units(self, a: list[bytes], b: list[bytes]) -> Units:
        ids_a, ids_b = (np.frombuffer(b"".join(side), np.uint32).astype(np.int64) for side in (a, b))
        n_a, n_b = (np.fromiter(map(len, side), np.int64, len(side)) // 4 for side in (a, b))
        ends_a, ends_b = np.cumsum(self.a_bytes[ids_a]), np.cumsum(self.b_bytes[ids_b])
        total = int(ends_a[-1]) if len(ends_a) else 0
        is_a, is_b = np.zeros(total + 1, bool), np.zeros(total + 1, bool)
        is_a[ends_a] = is_b[ends_b] = True
        # between two ends, one token of each side covers the bytes: that is one link
        ends = np.flatnonzero(is_a | is_b)
        pairs = ids_a[np.cumsum(is_a)[ends - 1]] << 32 | ids_b[np.cumsum(is_b)[ends - 1]]
        groups = np.cumsum(is_a & is_b)
        unit_ends = np.concatenate([[0], ends_a])[np.cumsum(n_a)]
        n_links = np.diff(np.cumsum(is_a | is_b)[unit_ends], prepend=0)
        n_groups = np.diff(groups[unit_ends], prepend=0)
        return Units(n_a, n_b, n_groups, n_links, pairs, self._texts(ids_a, ids_b, groups[ends_a - 1], groups[ends_b - 1], n_a + n_b))

    def _texts(self, ids_a, ids_b, group_a, group_b, sizes) -> np.ndarray:
        """``a1,a2|b1;`` for each group, joined per stretch."""
        side = np.concatenate([2 * group_a, 2 * group_b + 1])
        order = np.argsort(side, kind="stable")
        side = side[order]
        last = np.diff(side, append=-1) != 0
        mark = np.where(last, 1 + side % 2, 0)
        from_b, ids = side % 2 == 1, np.concatenate([ids_a, ids_b])[order]
        parts = np.empty(len(ids), object)
        parts[~from_b] = self.names[0][(ids + mark * len(self.a_bytes))[~from_b]]
        parts[from_b] = self.names[1][(ids + mark * len(self.pieces))[from_b]]
        texts, parts, at = np.empty(len(sizes), object), parts.tolist(), 0
        for i, size in enumerate(sizes.tolist()):
            texts[i] = "".join(parts[at : at + size])
            at += size
        return texts

    def align(self, texts: list[str]) -> tuple[Units, np.ndarray, np.ndarray]:
        """The different stretches of the texts, and which text has which stretch, in order."""
        words, codes, ends = words_of(texts)
        self.a.trim()
        self._learn(words)
        a, b = [self.a[word] for word in words], [self.b[word] for word in words]
        counts = np.diff(ends, prepend=0)
        doc = np.repeat(np.arange(len(texts)), counts)
        fits = np.array([bool(x and y) for x, y in zip(a, b, strict=True)], bool)
        odd = np.bincount(doc[~fits[codes]], minlength=len(texts)) > 0
        a, b = ([x if ok else b"" for x, ok in zip(side, fits, strict=True)] for side in (a, b))
        # such texts become one stretch each, in place of their first word
        keep, codes = ~odd[doc], codes.astype(np.int64)
        for i in np.flatnonzero(odd).tolist():
            whole = self._whole(texts[i]) if texts[i] else (b"", b"")
            if whole[0]:
                first = ends[i] - counts[i]
                keep[first], codes[first] = True, len(a)
                a.append(whole[0])
                b.append(whole[1])
        return self.units(a, b), doc[keep], codes[keep]


def aligner(byte_path: str, piece_path: str) -> Aligner:
    if (byte_path, piece_path) not in ALIGNERS:
        ALIGNERS[byte_path, piece_path] = Aligner(byte_path, piece_path)
    return ALIGNERS[byte_path, piece_path]


def pack(docs: np.ndarray, size: int) -> bytes:
    """A set of documents of a block of ``size``: a list of numbers, or bits if that is shorter."""
    if 16 * len(docs) <= size:
        return b"L" + docs.astype("<u2").tobytes()
    bits = np.zeros(size, bool)
    bits[docs] = True
    return b"B" + np.packbits(bits, bitorder="little").tobytes()


def unpack(plane: bytes) -> np.ndarray:
    if plane[:1] == b"L":
        return np.frombuffer(plane, "<u2", offset=1)
    return np.flatnonzero(np.unpackbits(np.frombuffer(plane, np.uint8, offset=1), bitorder="little"))


def popcount(plane: bytes) -> int:
    if plane[:1] == b"L":
        return len(plane) // 2
    return int(np.bitwise_count(np.frombuffer(plane, np.uint8, offset=1)).sum())


def union(planes: list[bytes]) -> int:
    """Number of documents in any of the planes."""
    return popcount(planes[0]) if len(planes) == 1 else len(np.unique(np.concatenate([unpack(plane) for plane in planes])))


PLANES = pa.list_(pa.binary())


class Block:
    """Postings of some documents, gathered chunk by chunk."""

    def __init__(self):
        self.n_docs = self.n_postings = 0
        self.held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, units: Units, doc: np.ndarray, code: np.ndarray, n_docs: int) -> None:
        many = len(units.n_links)
        stretches, repeats = np.unique(doc * many + code, return_counts=True)
        doc, code = stretches // many, stretches % many
        pairs, place = np.unique(units.pairs, return_inverse=True)
        starts, links = np.cumsum(units.n_links) - units.n_links, units.n_links[code]
        key = gather(place, starts[code], links) * n_docs + np.repeat(doc, links)
        order = np.argsort(key)
        key = key[order]
        first = np.flatnonzero(np.diff(key, prepend=-1))
        if len(first):
            times = np.add.reduceat(np.repeat(repeats, links)[order], first)
            self.held.append((pairs[key[first] // n_docs], self.n_docs + key[first] % n_docs, times))
        self.n_docs += n_docs
        self.n_postings += len(first)

    def rows(self, number: int, step: int = 20_000) -> Iterator[dict[str, pa.Array]]:
        """(block, a, b, planes), a row per pair of ids."""
        if not self.held:
            return
        pair, doc, times = (np.concatenate(column) for column in zip(*self.held, strict=True))
        order = np.argsort(pair, kind="stable")
        pair, doc, times = pair[order], doc[order], times[order]
        starts = np.flatnonzero(np.diff(pair, prepend=-1))
        planes: list[list[bytes]] = [[] for _ in starts]
        for k in range(int(times.max()).bit_length()):
            inside = (times >> k & 1).astype(bool)
            docs, ends = doc[inside], np.add.reduceat(inside, starts, dtype=np.int64).cumsum().tolist()
            at = 0
            for held, end in zip(planes, ends, strict=True):
                held.append(pack(docs[at:end], self.n_docs))
                at = end
        for held in planes:
            while held[-1] == b"L":
                held.pop()  # higher planes that no document needs
        for i in range(0, len(starts), step):
            some = pair[starts[i : i + step]]
            yield {
                "block": pa.array([number] * len(some), pa.int64()),
                "a": pa.array(some >> 32, pa.int64()),
                "b": pa.array(some & 0xFFFFFFFF, pa.int64()),
                "planes": pa.array(planes[i : i + step], PLANES),
            }


COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def index_pairs(docs: DataFrame, byte_path: str, piece_path: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The inverted index of ``docs``, stored.  It has two kinds of rows, both with their ``block``:

    * documents: ``place`` in the block, ``key``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` and
      ``groups_sha256``;
    * postings: the ids ``a`` and ``b``, and ``planes``.

    A text that is null or empty, or that a tokenizer does not spell back, has no tokens.
    """

    def build(batches):
        from pyspark import TaskContext

        tools, number, block = aligner(byte_path, piece_path), TaskContext.get().partitionId() << 32, Block()

        def batch_of(columns: dict[str, pa.Array]) -> pa.RecordBatch:
            n = len(columns["block"])
            return pa.RecordBatch.from_arrays([columns[f.name] if f.name in columns else pa.nulls(n, f.type) for f in arrow], schema=arrow)

        for batch in batches:
            keys, at = batch.column(0), 0
            arrow = pa.schema([
                ("block", pa.int64()), ("place", pa.int32()), ("key", keys.type), *[(name, pa.int64()) for name in COUNTS],
                ("groups_sha256", pa.string()), ("a", pa.int64()), ("b", pa.int64()), ("planes", PLANES),
            ])
            for some in chunks(value.as_py() or "" for value in batch.column(1)):
                if block.n_postings > BLOCK_POSTINGS or block.n_docs + len(some) > BLOCK_DOCS:
                    yield from map(batch_of, block.rows(number))
                    number, block = number + 1, Block()
                units, doc, code = tools.align(some)
                n, ends = len(some), np.searchsorted(doc, np.arange(len(some)), "right").tolist()
                found = {name: np.bincount(doc, getattr(units, name)[code], n).astype(np.int64) for name in COUNTS}
                digests, first = [], 0
                for end in ends:
                    groups = "".join(units.texts[code[first:end]].tolist())[:-1]
                    digests.append(hashlib.sha256(groups.encode()).hexdigest() if groups else "")
                    first = end
                yield batch_of(
                    {"block": pa.array([number] * n, pa.int64()), "place": pa.array(range(block.n_docs, block.n_docs + n), pa.int32())}
                    | {"key": keys.slice(at, n), "groups_sha256": pa.array(digests)}
                    | {name: pa.array(values) for name, values in found.items()}
                )
                block.add(units, doc, code, n)
                at += n
        if block.n_docs:
            yield from map(batch_of, block.rows(number))

    kind = docs.schema[key].dataType.simpleString()
    counts = ", ".join(f"{name} long" for name in COUNTS)
    schema = f"block long, place int, key {kind}, {counts}, groups_sha256 string, a long, b long, planes array<binary>"
    return stored(docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(build, schema), "token-pairs")


@F.arrow_udf(T.StructType([T.StructField("n_docs", T.LongType()), T.StructField("n_links", T.LongType())]))
def counted(planes: pa.Array) -> pa.Array:
    rows = planes.to_pylist()
    links = [sum(popcount(plane) << k for k, plane in enumerate(row)) for row in rows]
    return pa.StructArray.from_arrays([pa.array([union(row) for row in rows], pa.int64()), pa.array(links, pa.int64())], ["n_docs", "n_links"])


def score_pairs(index: DataFrame) -> DataFrame:
    """How two vocabularies match: ids ``a`` and ``b``, ``n_docs`` and ``n_links`` of the whole corpus, and
    ``best`` where no other ``a`` is linked to ``b`` more often."""
    pairs = stored(
        index.where("planes is not null").select("a", "b", counted("planes").alias("n"))
        .groupBy("a", "b").agg(F.sum("n.n_docs").alias("n_docs"), F.sum("n.n_links").alias("n_links")),
        "pair-counts",
    )
    highest = pairs.groupBy("b").agg(F.max("n_links").alias("highest"))
    return pairs.join(highest, "b").select("a", "b", "n_docs", "n_links", (F.col("n_links") == F.col("highest")).alias("best"))


def document_scores(index: DataFrame, pairs: DataFrame) -> DataFrame:
    """The documents of an index with ``n_best``, their links that are the best of their ``b``, and
    ``count_sum``, the corpus counts of all their links added up."""
    docs = index.where("planes is null").select("block", "place", "key", *COUNTS, "groups_sha256")
    postings = index.where("planes is not null").select(F.col("block").alias("home"), "a", "b", "planes")
    # scores travel to the blocks by themselves, so that the bitmaps are shuffled once
    scores = postings.select("home", "a", "b").join(pairs.select("a", "b", "n_links", "best"), ["a", "b"])
    scored = postings.unionByName(scores, allowMissingColumns=True)

    def give_back(docs: pa.Table, postings: pa.Table) -> pa.Table:
        places = docs.column("place").to_numpy()
        size = int(places.max()) + 1 if len(places) else 0
        best, total = np.zeros(size, np.int64), np.zeros(size, np.int64)
        a, b, planes, links, is_best = (postings.column(c).to_pylist() for c in ("a", "b", "planes", "n_links", "best"))
        pairs = list(zip(a, b, strict=True))
        scores = {pair: (n, top) for pair, n, top in zip(pairs, links, is_best, strict=True) if n is not None}
        for pair, some in zip(pairs, planes, strict=True):
            score, is_best = scores[pair]
            for k, plane in enumerate(some or ()):
                held = unpack(plane)  # each document once, so adding in place is safe
                total[held] += score << k
                if is_best:
                    best[held] += 1 << k
        return docs.drop_columns(["block", "place"]).append_column("n_best", pa.array(best[places])).append_column("count_sum", pa.array(total[places]))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.schema.fields if f.name not in ("block", "place"))
    return docs.groupBy("block").cogroup(scored.groupBy("home")).applyInArrow(give_back, f"{fields}, n_best long, count_sum long")


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document."""
    piece_path = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE)
    index = index_pairs(table(spark, tables_dir, "documents"), default_tokenizer(), piece_path)
    found = document_scores(index, stored(score_pairs(index), "pair-scores"))
    return found.select(F.col("key").alias("doc_id"), *COUNTS, "n_best", "count_sum", "groups_sha256")
