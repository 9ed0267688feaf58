"""Helpers that several corpus operators use."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.storage import new_run_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared storage and read it back.

    Later steps read the files, so a lost executor costs no recomputation of what came before.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def records(**fields: T.DataType) -> T.ArrayType:
    """The type of an array of structs."""
    return T.ArrayType(T.StructType([T.StructField(name, kind) for name, kind in fields.items()]))


# Finds are structs of this type; ``place`` is the kind's position in its list of kinds, so that
# sorting the structs orders finds by start and then by kind.
FINDS = records(start=T.IntegerType(), place=T.IntegerType(), kind=T.StringType(), end=T.IntegerType())
FINDS_ARROW = pa.list_(
    pa.struct([("start", pa.int32()), ("place", pa.int32()), ("kind", pa.string()), ("end", pa.int32())])
)


def finds_text(finds: Column) -> Column:
    """``kind:start:end`` of each find, comma-joined; empty for none."""
    part = F.transform(
        finds,
        lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")),
    )
    return F.concat_ws(",", part)


def count_kind(finds: Column, kind: str) -> Column:
    return F.size(F.filter(finds, lambda s: s["kind"] == kind)).cast("long")


FILTER_BITS = 25


class HashFilter:
    """A bitmap of fixed size (4 MB) that tells which 64-bit hashes cannot be in a set.

    It thins rows before an exact join, so a crowded bitmap costs time but never a result.
    """

    def __init__(self, slots: np.ndarray, words: np.ndarray):
        self.slots, self.words, self.bits = slots, words, None

    def __getstate__(self):
        return {"slots": self.slots, "words": self.words, "bits": None}

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        if self.bits is None:
            self.bits = np.zeros(1 << (FILTER_BITS - 6), dtype=np.uint64)
            self.bits[self.slots] = self.words
        at = hashes >> np.uint64(64 - FILTER_BITS)
        return (self.bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) != 0


def hash_filter(hashes: DataFrame, column: str) -> HashFilter:
    """The filter of a column of 64-bit hashes.  At most 2**19 rows come to the driver, however
    many hashes there are."""
    bit = F.shiftrightunsigned(F.col(column), 64 - FILTER_BITS)
    words = (
        hashes.select(F.shiftright(bit, 6).alias("slot"), F.expr(f"shiftleft(1L, int(shiftrightunsigned({column}, {64 - FILTER_BITS}) & 63))").alias("word"))
        .groupBy("slot")
        .agg(F.bit_or("word").alias("word"))
        .toPandas()
    )
    return HashFilter(words["slot"].to_numpy(np.int64), words["word"].to_numpy(np.int64).view(np.uint64))


LONG_WORD = 40


class WordHashes(dict):
    """64-bit hashes of words, remembered; forgets all once it holds ``limit`` words.  Long words, which
    seldom come again, are not kept, so the memory is bounded too."""

    def __init__(self, limit: int = 250_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        import xxhash

        value = xxhash.xxh64_intdigest(word)
        if len(word) <= LONG_WORD:
            if len(self) >= self.limit:
                self.clear()
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))
