"""Near-duplicate documents by SimHash and a generalised pigeonhole search.

A fingerprint has one bit per majority vote of the hashes of all four-word shingles.  Two
fingerprints within ``distance`` bits of each other are linked, and linked documents form groups.

To find all links without comparing all pairs, the 64 bits are dealt into parts.  If each part ``i``
is searched up to ``t_i`` differing bits and the ``t_i + 1`` add up to ``distance + 1``, every link shows up
in some part.  Bits that vary together share a part, and a small dynamic programme picks the number
of parts and their thresholds that cost least, from candidate counts estimated on a sample.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.llm.components import component_labels
from ingestkit.llm.shared import stored, table

SHINGLE_WORDS = 4
DISTANCE = 4
SEED = 42
MAX_GROUP = 20_000  # fingerprints compared in one place; larger groups are compared block by block
SALTS = 16  # places over which the fingerprints of one group are spread
ROW_COST = 300  # a shuffled row costs about as much as so many comparisons


def fingerprint_of(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles, ASCII capitals lowered; 0 for a text without words."""
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, n: end + 1 + n))
    starts = [0, *(end + 1 for end in ends)]
    n = max(1, len(words) - shingle + 1)
    ends = ends[shingle - 1 :] or ends[-1:]
    digest = xxhash.xxh64_digest
    votes = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        some = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts[i : min(n, i + (1 << 16))], ends[i : i + (1 << 16)], strict=False)])
        votes += np.unpackbits(np.frombuffer(some, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big")


def fingerprint(text: str | Column, shingle: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed long."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        values = np.array([fingerprint_of(t.as_py(), shingle) for t in texts], dtype=np.uint64)
        return pa.array(values.view(np.int64), pa.int64())

    return simhash(text)


@dataclass(frozen=True)
class Part:
    """Bits searched together, and up to how many of them may differ."""

    bits: tuple[int, ...]
    threshold: int


def group_bits(sample: np.ndarray, parts: int) -> list[tuple[int, ...]]:
    """Deal the 64 bits into parts of about equal size, the most correlated bits together."""
    bits = np.unpackbits(sample.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)[:, ::-1].astype(float)
    bits -= bits.mean(axis=0)
    spread = np.maximum(np.sqrt((bits**2).sum(axis=0)), 1e-9)
    alike = np.abs(bits.T @ bits) / np.outer(spread, spread)
    free, groups = set(range(64)), []
    for k in range(parts):
        size = len(free) // (parts - k)
        order = sorted(free)
        group = [max(order, key=lambda b: (alike[b, order].sum(), -b))]
        while len(group) < size:
            rest = sorted(free - set(group))
            group.append(max(rest, key=lambda b: (alike[b, group].sum(), -b)))
        groups.append(tuple(sorted(group)))
        free -= set(group)
    return groups


def _keys(bits: int, threshold: int) -> float:
    """Search keys that a fingerprint has in a part (see ``search_keys``)."""
    return {-1: 0, 0: 1, 1: 1 + bits / 2, 2: 1 + bits}[threshold]


def plan_parts(sample: np.ndarray, rows: int, distance: int = DISTANCE) -> list[Part]:
    """The cheapest parts and thresholds that miss no pair within ``distance`` bits."""
    pairs = rows * rows / 2
    best: tuple[float, list[Part]] | None = None
    sample = sample[:1000]
    for n_parts in range(distance + 1, 1, -1):
        table: dict[int, tuple[float, list[Part]]] = {0: (0.0, [])}
        for bits in group_bits(sample, n_parts):
            mask = np.uint64(sum(1 << b for b in bits))
            differ = np.bitwise_count((sample[:, None] ^ sample[None, :]) & mask)[np.triu_indices(len(sample), 1)]
            costs = {}
            for t in (-1, 0, 1, 2):
                # what chance alone would give stands in for what a small sample cannot show
                chance = sum(_choose(len(bits), i) for i in range(t + 1)) / 2.0 ** len(bits)
                share = ((differ <= t).sum() + chance * 1e4) / (len(differ) + 1e4) if t >= 0 else 0.0
                costs[t] = share * pairs + ROW_COST * rows * _keys(len(bits), t)
            step: dict[int, tuple[float, list[Part]]] = {}
            for used, (cost, chosen) in table.items():
                for t, more in costs.items():
                    total = used + t + 1
                    if total <= distance + 1 and (total not in step or cost + more < step[total][0]):
                        step[total] = (cost + more, [*chosen, Part(bits, t)])
            table = step
        if distance + 1 in table and (best is None or table[distance + 1][0] < best[0]):
            best = table[distance + 1]
    assert best is not None
    return [p for p in best[1] if p.threshold >= 0]


def _choose(n: int, k: int) -> int:
    from math import comb

    return comb(n, k)


def search_keys(value: Column, parts: list[Part]) -> Column:
    """(part, key) structs such that fingerprints within a part's threshold share a key.

    Threshold 0 takes the part's own bits.  Threshold 1 adds every value with one more bit set, so
    of two neighbours the lower one reaches the upper one's own key.  Threshold 2 adds every value
    one bit away; two fingerprints two bits apart meet in the middle.
    """
    keys = []
    for i, part in enumerate(parts):
        own = value.bitwiseAND(F.lit(_signed(sum(1 << b for b in part.bits))))
        flips = [F.lit(_signed(1 << b)) for b in part.bits] if part.threshold else []
        near = [own.bitwiseOR(f) if part.threshold == 1 else own.bitwiseXOR(f) for f in flips]
        keys.append(F.array_distinct(F.array(*[F.struct(F.lit(i).alias("part"), k.alias("key")) for k in (own, *near)])))
    return F.concat(*keys)


def _signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def links_among(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Enough links to connect all values that are connected: at most one less than values.

    Walks outwards from one value at a time and compares only with values not reached yet, so a
    large group of near copies is soon done with.
    """
    links, left = [], values
    while len(left) > 1:
        todo, left = [left[0]], left[1:]
        while todo and len(left):
            at = todo.pop()
            near = np.bitwise_count(left ^ at) <= distance
            if near.any():
                reached = left[near]
                links += [(int(at), int(other)) for other in reached.view(np.int64)]
                todo += list(reached)
                left = left[~near]
    return links


LINKS_ARROW = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))


def near_links(prints: DataFrame, distance: int = DISTANCE, max_group: int = MAX_GROUP) -> DataFrame:
    """Links (a, b) that connect every two of the distinct values in ``prints`` (column value) that
    a chain of steps of at most ``distance`` bits connects."""

    @F.arrow_udf("array<struct<a:long,b:long>>")
    def linked(groups: pa.Array) -> pa.Array:
        out = []
        for group in groups:
            values = np.unique(group.values.to_numpy(zero_copy_only=False)).view(np.uint64)
            out.append([{"a": _signed(a), "b": b} for a, b in links_among(values, distance)])
        return pa.array(out, LINKS_ARROW)

    rows = prints.count()
    sample = prints.orderBy(F.xxhash64("value")).limit(1000).toPandas()["value"].to_numpy(np.int64).view(np.uint64)
    if rows < 2:
        return prints.select(F.col("value").alias("a"), F.col("value").alias("b")).limit(0)
    parts = plan_parts(sample, rows, distance)
    keyed = prints.select("value", F.inline(search_keys(F.col("value"), parts)))
    crowded = stored(
        keyed.groupBy("part", "key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > max_group)
        .select("part", "key", F.ceil(F.col("n") / max_group).cast("int").alias("blocks")),
        "crowded-keys",
    )
    # a crowded group is cut into blocks; each pair of blocks is compared in its own place
    block = F.pmod(F.xxhash64("value"), F.col("blocks")).cast("int")
    blocked = (
        keyed.join(crowded, ["part", "key"], "left")
        .select("part", "key", "value", F.coalesce("blocks", F.lit(1)).alias("blocks"))
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    return (
        blocked.groupBy("part", "key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .agg(F.collect_list("value").alias("group"))
        .where(F.size("group") > 1)
        .select(F.inline(linked("group")))
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, text: str = "text", key: str = "doc_id", *, shingle: int = SHINGLE_WORDS, distance: int = DISTANCE
) -> DataFrame:
    """(key, fingerprint, component_id) for each row of ``docs``.

    ``fingerprint`` is a signed long, ``component_id`` the smallest key among all rows that links
    lead to, the row itself included.  Null texts and texts without words have fingerprint 0 and
    link like any other; null keys are ignored when the smallest is picked.
    """
    prints = stored(docs.select(F.col(key).alias("id"), fingerprint(F.col(text), shingle).alias("value")), "fingerprints")
    first = stored(prints.groupBy("value").agg(F.min("id").alias("id")), "distinct-fingerprints")
    labels = stored(component_labels(near_links(first.select("value"), distance)), "fingerprint-groups")
    linked = first.join(labels, first["value"] == labels["node"]).select("label", "value", "id")
    # one group may hold much of all fingerprints, so its rows meet its smallest key in several places
    smallest = linked.groupBy("label").agg(F.min("id").alias("component_id")).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    )
    salted = linked.select("label", "value", F.pmod(F.xxhash64("value"), F.lit(SALTS)).cast("int").alias("salt"))
    moved = salted.join(smallest, ["label", "salt"]).select("value", "component_id")
    # stored, so that the last join shuffles both sides and adaptive execution can split a text with many copies
    component = stored(
        first.join(moved, "value", "left").select("value", F.coalesce("component_id", "id").alias("component_id")),
        "fingerprint-components",
    )
    return prints.join(component, "value").select(F.col("id").alias(key), F.col("value").alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, text: str = "text", key: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group, the row with the smallest key.

    Null keys count as largest.  Rows that share key and text are copies, and one of them stays.
    """
    identity = F.struct(F.col(key).isNull().alias("no_key"), F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"))
    groups = near_duplicates(docs.select(text, identity.alias("row")), text, "row", **options)
    dropped = stored(
        groups.where("row != component_id").select("row.*").distinct().select("key", "text_hash"),
        "dropped-rows",
    )
    same_text = F.xxhash64(F.col(f"docs.`{text}`")) == F.col("dropped.text_hash")
    same_key = F.col(f"docs.`{key}`").eqNullSafe(F.col("dropped.key"))
    kept = docs.alias("docs").join(dropped.alias("dropped"), same_text & same_key, "left_anti")
    copies = groups.where("row = component_id").groupBy("row").count().where("count > 1").limit(1).count()
    return kept.dropDuplicates([key, text]) if copies else kept


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
