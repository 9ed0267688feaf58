"""Personal data: patterns for direct identifiers, and the words that give them away.

Addresses, phone and card numbers are found by pattern.  Each distinct value found is a protected
entity.  Words that keep standing near one and the same entity reveal it even where the value
itself is cut out, so the corpus is asked how much: with ``p`` the share of documents,

    disclosure = PMI(entity, word) / IC(entity)
               = ln(p(entity, word) / (p(entity) p(word))) / -ln p(entity)

is 1 for a word that stands nowhere but near the entity and 0 for one that is independent of it.
Words above a threshold are removed, those above a lower one are generalised to the kind of word
they are.  Both happen wherever the word stands, also in texts that do not write the entity itself.
Only words seen with the entity in several different contexts count, so copies of one text prove
nothing.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.llm.shared import (
    FINDS,
    FINDS_ARROW,
    HashFilter,
    WordHashes,
    count_kind,
    finds_text,
    hash_filter,
    records,
    stored,
    table,
)

KINDS = ("email", "ip", "card", "phone", "removed", "generalised")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
WORD = re.compile(r"[^\W\d_]{3,}")
CONTEXT_CHARS = 60


def _emails(text: str):
    """Walks from each @ to both sides, which a plain pattern would do from every character."""
    floor, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > floor and text[start - 1] in LOCAL_PART:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
            floor = found.end()
        at = text.find("@", max(at + 1, floor))


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def _byte(part: str) -> bool:
    return len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255


def identifiers(text: str) -> list[tuple[int, int, str, int]]:
    """(start, place of kind, kind, end) of every direct identifier, in order."""
    found = [(a, 0, "email", b) for a, b in _emails(text)]
    if DIGIT.search(text):
        found += [(m.start(), 1, "ip", m.end()) for m in IP.finditer(text) if all(map(_byte, m.groups()))]
        for m in CARD.finditer(text):
            digits = NOT_DIGIT.sub("", m.group())
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, "card", m.end()))
        if "+" in text:
            for m in PHONE.finditer(text):
                if 9 <= len(NOT_DIGIT.sub("", m.group())) <= 15:
                    found.append((m.start(), 3, "phone", m.end()))
    return sorted(found)


def entity(kind: str, value: str) -> str:
    """One name for all spellings of a value."""
    return f"{kind}:{value.lower() if kind in ('email', 'ip') else NOT_DIGIT.sub('', value)}"


def in_find(found: list, a: int, b: int) -> bool:
    """Whether any of the ordered finds overlaps a stretch of text."""
    before = bisect_right(found, (b,))
    return any(s < b and a < e for s, _, _, e in found[max(0, before - 4) : before])


def nearby_words(text: str, found: list, start: int, end: int) -> list[str]:
    """Whole words within ``CONTEXT_CHARS`` of a find that are not part of any find."""
    lo, hi = max(0, start - CONTEXT_CHARS), min(len(text), end + CONTEXT_CHARS)
    words = []
    for m in WORD.finditer(text, lo, hi):
        a, b = m.span()
        if (a == lo and a > 0 and text[a - 1].isalpha()) or (b == hi and b < len(text) and text[b].isalpha()):
            continue  # cut by the edge
        if not in_find(found, a, b):
            words.append(m.group().lower())
    return words


CONTEXTS = records(entity=T.StringType(), context=T.LongType(), words=T.ArrayType(T.StringType()))
CONTEXTS_ARROW = pa.list_(
    pa.struct([("entity", pa.string()), ("context", pa.int64()), ("words", pa.list_(pa.string()))])
)
PLACES = records(word=T.StringType(), start=T.IntegerType(), end=T.IntegerType())
PLACES_ARROW = pa.list_(pa.struct([("word", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


@F.arrow_udf(T.StructType([T.StructField("base", FINDS), T.StructField("contexts", CONTEXTS)]))
def scan(texts: pa.Array) -> pa.Array:
    """Direct identifiers of each text and the words around them."""
    import xxhash

    base, contexts = [], []
    for text in texts.to_pylist():
        found = identifiers(text) if text else []
        base.append([dict(zip(("start", "place", "kind", "end"), f, strict=True)) for f in found])
        around = []
        for start, _, kind, end in found:
            words = nearby_words(text, found, start, end)
            context = xxhash.xxh64_intdigest(" ".join(words).encode()) - 2**63
            around.append(
                {
                    "entity": entity(kind, text[start:end]),
                    "context": context,
                    "words": words,
                }
            )
        contexts.append(around)
    return pa.StructArray.from_arrays(
        [pa.array(base, FINDS_ARROW), pa.array(contexts, CONTEXTS_ARROW)], names=["base", "contexts"]
    )


def texts_per_word(docs: DataFrame, text: str, wanted: HashFilter, limit: int = 100_000) -> DataFrame:
    """(word, n_word): how many texts hold each word that may be in the filtered set.

    Tasks count before they send anything, so a word that is in every text costs a row per task.
    """
    hashes = WordHashes()

    def count(batches):
        seen: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0).to_pylist():
                # any word may touch punctuation, so cut at whitespace first and look closer at the
                # few distinct pieces only
                words = list(set(WORD.findall(" ".join(set((value or "").lower().split())))))
                if words:
                    keep = wanted.may_hold(hashes.of([w.encode() for w in words]))
                    seen.update(w for w, k in zip(words, keep, strict=True) if k)
            if len(seen) > limit:
                yield pa.RecordBatch.from_pydict({"word": list(seen), "n": list(seen.values())})
                seen.clear()
        if seen:
            yield pa.RecordBatch.from_pydict({"word": list(seen), "n": list(seen.values())})

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n_word"))


@F.arrow_udf(T.LongType())
def word_hash(words: pa.Array) -> pa.Array:
    """The signed form of the hash that ``texts_per_word`` looks up."""
    import numpy as np

    values = WordHashes().of([w.encode() for w in words.to_pylist()])
    return pa.array(values.view(np.int64), pa.int64())


def disclosing_words(
    docs: DataFrame, mentions: DataFrame, n_docs: int, text: str, min_contexts: int, generalise_at: float, remove_at: float
) -> DataFrame:
    """(entity, word, disclosure, kind) of the words that reveal an entity.

    ``mentions`` has a row per (_row, entity, context, words).
    """
    pairs = mentions.select("_row", "entity", "context", F.explode("words").alias("word"))
    seen = (
        pairs.groupBy("entity", "word", "context").agg(F.lit(1).alias("one"))
        .groupBy("entity", "word").agg(F.sum("one").alias("contexts"))
        .where(F.col("contexts") >= min_contexts)
    )
    together = (
        pairs.select("_row", "entity", "word").distinct()
        .join(seen.select("entity", "word"), ["entity", "word"], "left_semi")
        .groupBy("entity", "word").agg(F.count(F.lit(1)).alias("n_both"))
    )
    together = stored(together, "pii-pairs")
    wanted = hash_filter(together.select("word").distinct().select(word_hash("word").alias("h")), "h")
    word_docs = texts_per_word(docs, text, wanted)
    entity_docs = (
        mentions.select("_row", "entity").distinct().groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity"))
    )
    information = F.log(F.lit(float(n_docs)) / F.col("n_entity"))
    disclosure = 1 + F.log(F.col("n_both") / F.greatest("n_word", "n_both")) / information
    return (
        together.join(word_docs, "word").join(entity_docs, "entity")
        .where(F.col("n_entity") < n_docs)
        .select("entity", "word", disclosure.alias("disclosure"))
        .where(F.col("disclosure") >= generalise_at)
        .withColumn("kind", F.when(F.col("disclosure") >= remove_at, "removed").otherwise("generalised"))
    )


def places_of(text: str, found: str, wanted: HashFilter) -> Column:
    """Where words that may be in the filtered set stand in a text, outside its finds."""
    hashes = WordHashes()

    @F.arrow_udf(PLACES)
    def places(texts: pa.Array, finds: pa.Array) -> pa.Array:
        out = []
        for value, base in zip(texts.to_pylist(), finds, strict=True):
            # few texts hold such a word, so the distinct words are looked up before any place
            words = list({w.lower() for w in set(WORD.findall(" ".join(set((value or "").split()))))})
            keep = wanted.may_hold(hashes.of([w.encode() for w in words])) if words else ()
            held = {w for w, k in zip(words, keep, strict=True) if k}
            standing = []
            if held:
                known = [(f["start"], f["place"], f["kind"], f["end"]) for f in base.as_py()]
                for m in WORD.finditer(value):
                    word = m.group().lower()
                    if word in held and not in_find(known, *m.span()):
                        standing.append({"word": word, "start": m.start(), "end": m.end()})
            out.append(standing)
        return pa.array(out, PLACES_ARROW)

    return places(text, found)


def find_personal_data(
    docs: DataFrame,
    text: str = "text",
    keep: tuple[str, ...] = ("doc_id",),
    *,
    min_contexts: int = 3,
    generalise_at: float = 0.85,
    remove_at: float = 0.95,
) -> DataFrame:
    """``keep`` columns, ``base`` (direct identifiers) and ``finds`` (these and every place of a
    revealing word).

    One row comes back per row of ``docs``, repeated rows and null keys included; a null text has
    no finds.  A kept column named ``base`` or ``finds`` is replaced.
    """
    keep = tuple(c for c in keep if c not in ("base", "finds"))
    scanned = stored(
        docs.select(F.struct(*keep).alias("kept"), F.col(text).alias("_text"), scan(F.col(text)).alias("scan"))
        .select("kept", "_text", "scan.*", F.monotonically_increasing_id().alias("_row")),
        "pii-scan",
    )
    mentions = scanned.select("_row", F.inline("contexts"))
    words = disclosing_words(scanned, mentions, scanned.count(), "_text", min_contexts, generalise_at, remove_at)
    # a word that reveals several entities is treated as for the one it reveals most
    words = stored(words.groupBy("word").agg(F.max("kind").alias("kind")), "pii-words")
    wanted = hash_filter(words.select(word_hash("word").alias("h")), "h")
    place = F.when(F.col("kind") == "removed", 4).otherwise(5)
    revealed = (
        scanned.select("_row", F.inline(places_of("_text", "base", wanted)))
        .join(words, "word")
        .groupBy("_row").agg(F.collect_list(F.struct("start", place.alias("place"), "kind", "end")).alias("_more"))
    )
    finds = F.array_sort(F.concat("base", F.coalesce("_more", F.array().cast(FINDS))))
    return scanned.join(revealed, "_row", "left").select("kept.*", "base", finds.alias("finds"))


@F.arrow_udf(T.StringType())
def redact(texts: pa.Array, finds: pa.Array) -> pa.Array:
    """Texts with finds replaced: identifiers by their kind, generalised words by ``<name>`` or
    ``<word>``, removed words by nothing.  Of overlapping finds, the first wins."""
    out = []
    for text, found in zip(texts.to_pylist(), finds.to_pylist(), strict=True):
        parts, at = [], 0
        for f in found or ():
            if text is None or f["start"] < at:
                continue
            value = text[f["start"] : f["end"]]
            label = f"<{f['kind']}>"
            if f["kind"] == "removed":
                label = ""
            elif f["kind"] == "generalised":
                label = "<name>" if value[:1].isupper() else "<word>"
            parts += [text[at : f["start"]], label]
            at = f["end"]
        out.append(None if text is None else "".join(parts) + text[at:])
    return pa.array(out, pa.string())


def sanitise(docs: DataFrame, text: str = "text", **thresholds) -> DataFrame:
    """``docs`` with personal data and revealing words taken out of the text."""
    found = find_personal_data(docs, text, tuple(docs.columns), **thresholds)
    return found.withColumn(text, redact(text, "finds")).select(*[c for c in docs.columns if c not in ("base", "finds")])


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finds of every document: counts by kind, a digest of the identifiers, and all finds."""
    found = find_personal_data(table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        *[count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in KINDS[:4]],
        F.sha2(finds_text(F.col("base")), 256).alias("base_sha256"),
        finds_text(F.col("finds")).alias("spans"),
    )
