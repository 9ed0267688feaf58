"""Benchmark items inside training texts, found by spaced-seed hashing.

A seed hashes five words out of nine: a fixed mask says which, so a changed word under one of the
other four positions does not matter.  Between them the two masks hit every stretch of twelve
words in which at most two were replaced.  Items of fewer than twelve words have masks of their own,
by length, which hit the item whatever words the rule allows to be replaced.  Seeds of the texts meet
those of the benchmark in an equi-join, and around each hit the words themselves are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.llm.shared import HashFilter, WordHashes, hash_filter, stored, table

# Positions that each mask looks at.  Any two replaced words in twelve leave one mask a clear hit.
MASKS = ((0, 4, 5, 7, 8), (0, 2, 3, 5, 8))
STRETCH = 12  # words compared; an item with fewer is compared whole
LEAST_EQUAL = 0.8
BACK = 3  # most words of a stretch before its seed
WINDOW = BACK + STRETCH

# Everything in ASCII that is no letter or digit separates words.
SEPARATORS = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def split_words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().translate(SEPARATORS).split()


def masks_for(length: int) -> tuple[tuple[int, ...], ...]:
    """Masks that hit an item of so many words, whichever words the rule allows to be replaced.

    The words of a short item are dealt to groups, and each mask leaves out as many groups as words
    may be replaced.  Where none may be, the one mask is the whole item.
    """
    if length >= STRETCH:
        return MASKS
    replaced = length - math.ceil(LEAST_EQUAL * length)
    groups = 1 if not replaced else replaced + 2
    masks = set()
    for out in combinations(range(groups), replaced):
        mask = [i for i in range(length) if i % groups not in out]
        masks.add(tuple(i - mask[0] for i in mask))
    return tuple(sorted(masks))


def seeds(words: np.ndarray, masks: Iterable[tuple[int, ...]]) -> list[np.ndarray]:
    """Per mask, the hash of the seed at each position."""
    out = []
    for mask in masks:
        n = max(0, len(words) - mask[-1])
        value = np.full(n, sum(1 << offset for offset in mask), dtype=np.uint64)
        for offset in mask:
            value = (value ^ words[offset : offset + n]) * np.uint64(0x9E3779B97F4A7C15)
            value ^= value >> np.uint64(29)
        out.append(value)
    return out


def windows(words: np.ndarray, at: np.ndarray, outside: int) -> np.ndarray:
    """32-bit word hashes around each position; ``outside`` fills what lies beyond the text."""
    padded = np.full(len(words) + BACK + STRETCH, outside, dtype=np.uint32)
    padded[BACK : BACK + len(words)] = words >> np.uint64(32)
    return padded[at[:, None] + np.arange(WINDOW)]


SEED = "array<struct<seed:long,at:int,around:binary>>"
SEED_ARROW = pa.list_(pa.struct([("seed", pa.int64()), ("at", pa.int32()), ("around", pa.binary())]))


def once(function):
    """``function`` marked so that Spark computes it once a row.  A filter on its result would else compute
    it a second time, in a Python worker of its own."""
    return function.asNondeterministic()


def seed_rows(
    text: str | Column, outside: int, wanted: HashFilter | None = None, lengths: Iterable[int] = ()
) -> Column:
    """Seeds of a text with the words around them.

    An item has the seeds of its own length.  With ``wanted``, a text has those for items of all the
    ``lengths`` that may match.
    """
    hashes = WordHashes()
    masks = sorted({mask for n in lengths for mask in masks_for(n)})

    @F.arrow_udf(SEED)
    def found(texts: pa.Array) -> pa.Array:
        ends, all_seeds, all_at, around = [0], [], [], []
        for text in texts:
            words = hashes.of(split_words(text.as_py()))
            n = 0
            if len(words):
                for values in seeds(words, masks if wanted else masks_for(len(words))):
                    at = np.flatnonzero(wanted.may_hold(values)) if wanted else np.arange(len(values))
                    if len(at):
                        all_seeds.append(values[at])
                        all_at.append(at)
                        around += [w.tobytes() for w in windows(words, at, outside)]
                        n += len(at)
            ends.append(ends[-1] + n)
        values = np.concatenate(all_seeds) if all_seeds else np.zeros(0, np.uint64)
        at = np.concatenate(all_at) if all_at else np.zeros(0, np.int64)
        rows = pa.StructArray.from_arrays(
            [pa.array(values.view(np.int64)), pa.array(at.astype(np.int32)), pa.array(around, pa.binary())],
            fields=list(SEED_ARROW.value_type),
        )
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)

    return once(found)(text)


@once
@F.arrow_udf(T.IntegerType())
def equal_words(a: pa.Array, b: pa.Array, stretch: pa.Array) -> pa.Array:
    """Most equal words, position by position, in any stretch of the given length."""
    if not len(a):
        return pa.array([], pa.int32())
    left, right = (np.frombuffer(b"".join(x.to_pylist()), np.uint32).reshape(-1, WINDOW) for x in (a, b))
    sums = np.zeros((len(left), WINDOW + 1), np.int32)
    np.cumsum(left == right, axis=1, out=sums[:, 1:])
    size = stretch.to_numpy(zero_copy_only=False)
    best = np.zeros(len(left), np.int32)
    for n in np.unique(size):
        rows = size == n
        best[rows] = (sums[rows, n:] - sums[rows, : WINDOW + 1 - n]).max(axis=1)
    return pa.array(best, pa.int32())


@F.arrow_udf(T.IntegerType())
def word_count(texts: pa.Array) -> pa.Array:
    return pa.array([len(split_words(t)) for t in texts.to_pylist()], pa.int32())


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    keys: tuple[str, ...] = ("doc_id",),
    item_text: str = "text",
    item_key: str = "item_id",
    salts: int = 16,
) -> DataFrame:
    """One row per text and benchmark item that share a stretch of words.

    Columns: ``keys``, ``item_key``, ``first_word`` and ``last_word`` (where in the text the hits
    begin), ``n_hits`` and ``equal_share`` (equal words in the best stretch).  A stretch is twelve
    words, or the whole item if that is shorter, and at least 80% of it must be equal; an item of one
    to four words must stand in the text as it is.  Null texts and items without words match nothing;
    texts with equal keys are reported together.  Seeds that many texts share are spread over
    ``salts`` join keys.
    """
    items = stored(
        benchmark.select(F.col(item_key).alias("item"), F.least(word_count(F.col(item_text)), F.lit(STRETCH)).alias("stretch"), seed_rows(F.col(item_text), 1).alias("seeds"))
        .select("item", "stretch", F.inline("seeds"))
        .dropDuplicates(["item", "seed", "around"])
        .select("item", "stretch", "seed", F.col("around").alias("item_around")),
        "benchmark-seeds",
    )
    wanted = hash_filter(items, "seed")
    lengths = [r["stretch"] for r in items.select("stretch").distinct().collect()]
    salt = F.pmod(F.xxhash64("key", "at"), F.lit(salts)).cast("int")
    hits = (
        docs.select(F.struct(*keys).alias("key"), seed_rows(F.col(text), 0, wanted, lengths).alias("seeds"))
        .select("key", F.inline("seeds"))
        .withColumn("salt", salt)
    )
    salted = items.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return (
        hits.join(salted, ["seed", "salt"])
        .withColumn("equal", equal_words("around", "item_around", "stretch"))
        .where(F.col("equal") >= F.ceil(LEAST_EQUAL * F.col("stretch")))
        .groupBy("key", "item")
        .agg(
            F.min("at").alias("first_word"),
            F.max("at").alias("last_word"),
            F.count(F.lit(1)).alias("n_hits"),
            F.max(F.col("equal") / F.col("stretch")).alias("equal_share"),
        )
        .select("key.*", F.col("item").alias(item_key), "first_word", "last_word", "n_hits", "equal_share")
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that share no stretch with the benchmark, with all their columns.

    Rows are dropped by what their text says, so null and repeated keys do not matter.
    """
    said = F.xxhash64(text), F.length(text)
    hashed = docs.select(text, said[0].alias("text_hash"), said[1].alias("text_length"))
    leaks = stored(
        find_leaks(hashed, benchmark, text, ("text_hash", "text_length")).select("text_hash", "text_length").distinct(),
        "leaking-texts",
    )
    return docs.join(leaks, (said[0] == leaks["text_hash"]) & (said[1] == leaks["text_length"]), "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with that item."""
    return find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
