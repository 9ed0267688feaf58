"""Toxic documents and the sentences that make them so, learned from labels of whole documents.

A document is toxic if any sentence is (multiple-instance learning).  Each sentence has a probability
from its words, and the document's is their noisy-or: one less the chance that no sentence is toxic.
Training moves the words' weights until the documents' probabilities fit their labels, so the model
learns which sentences are to blame although nobody labelled sentences.

Words count with their beginnings, so that other endings of a known word are recognised.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.llm.shared import records, stored, table

SAMPLE = 10_000  # labelled documents that the weights are fitted to
CANDIDATES = 20_000  # word parts looked at: the most frequent of toxic documents
FEATURES = 2_000  # word parts that get a weight
LEAST_G2 = 10.8  # how clearly a part must differ between the labels (one in a thousand by chance)
TOXIC = 0.7
OFFENDING = 0.5
REMEMBERED = 400_000

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")


def parts_of(token: str) -> list[str]:
    """The words of a lower-case token and their beginnings, which end in ``*``."""
    found = []
    for word in WORD.findall(token):
        found.append(word[:20])
        found += [word[:n] + "*" for n in (4, 5, 6) if len(word) > n]
    return found


class Remembered(dict):
    """Values of tokens, computed once.  Long tokens are not kept, and all go once there are many."""

    def __init__(self, value):
        super().__init__()
        self.value = value

    def __missing__(self, token: str):
        found = self.value(token)
        if len(token) <= 40:
            if len(self) >= REMEMBERED:
                self.clear()
            self[token] = found
        return found


def count_parts(texts: DataFrame, text: str, wanted: Iterable[str] | None = None) -> DataFrame:
    """(part, n): in how many of the texts each part stands; only the ``wanted`` ones if given."""
    wanted = None if wanted is None else frozenset(wanted)

    def count(batches):
        parts = Remembered(lambda token: [p for p in parts_of(token) if wanted is None or p in wanted])
        seen: Counter[str] = Counter()

        def rows():
            found = pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["part", "n"])
            seen.clear()
            return found

        for batch in batches:
            for value in batch.column(0):
                seen.update(set().union(*map(parts.__getitem__, set((value.as_py() or "").lower().split()))))
                if len(seen) > REMEMBERED:
                    yield rows()
        yield rows()

    return texts.select(text).mapInArrow(count, "part string, n long").groupBy("part").agg(F.sum("n").alias("n"))


def telling(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """G² of each part: how far its documents' labels are from those of all documents."""
    cells = np.array([[toxic, n_toxic - toxic], [clean, n_clean - clean]], float)
    expected = cells.sum(axis=0) * np.array([n_toxic, n_clean])[:, None, None] / (n_toxic + n_clean)
    return 2 * np.where(cells > 0, cells * np.log(np.maximum(cells, 1) / np.maximum(expected, 1e-9)), 0).sum(axis=(0, 1))


@dataclass
class ToxicityModel:
    """Weights of word parts, the score of a sentence without any, and that of a text without sentences."""

    weights: dict[str, float] = field(default_factory=dict)
    sentence: float = -10.0
    empty: float = -10.0


def softplus(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, x)


def fit(bags: list[list[list[int]]], labels: np.ndarray, n_parts: int, steps: int = 400, shrink: float = 2e-3) -> tuple[np.ndarray, float, float]:
    """Weights, sentence score and empty score that fit documents, given as the parts of each sentence.

    The chance that a text is clean is exp(-s), where s adds up softplus(score) over its sentences.
    Gradient steps with momentum (Adam) on the labels' likelihood.
    """
    doc = np.repeat(np.arange(len(bags)), [len(bag) for bag in bags])
    sentences = [parts for bag in bags for parts in bag]
    owner = np.repeat(np.arange(len(sentences)), [len(parts) for parts in sentences])
    parts = np.array([p for some in sentences for p in some], np.int64)
    at = np.concatenate([np.zeros(n_parts), [-5.0, -5.0]])
    mean, spread = np.zeros_like(at), np.zeros_like(at)
    toxic = labels == 1
    for step in range(1, steps + 1):
        score = at[-2] + np.bincount(owner, at[parts], len(sentences))
        s = softplus(at[-1]) + np.bincount(doc, softplus(score), len(bags))
        pull = np.where(toxic, -1 / np.expm1(np.clip(s, 1e-9, 500)), 1.0) / len(bags)
        by_sentence = pull[doc] / (1 + np.exp(-score))
        slope = np.concatenate(
            [np.bincount(parts, by_sentence[owner], n_parts) + shrink / 100 * at[:-2], [by_sentence.sum(), pull.sum() / (1 + np.exp(-at[-1]))]]
        )
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        at -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return at[:-2], float(at[-2]), float(at[-1])


def learn(labelled: DataFrame, text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learn from documents labelled 0 or 1.  Other labels are left out.

    Which word parts tell the labels apart is counted over all of them.  The weights are fitted to a
    sample of about ``SAMPLE`` documents.  Without both labels nothing is toxic.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(label).alias("label")).where("label in (0, 1)")
    n_toxic, n_clean = rows.agg(F.coalesce(F.sum("label"), F.lit(0)), F.coalesce(F.sum(1 - F.col("label")), F.lit(0))).first()
    if not n_toxic or not n_clean:
        return ToxicityModel()
    toxic = count_parts(rows.where("label = 1"), "text").orderBy(F.desc("n"), "part").limit(CANDIDATES).toPandas()
    clean = count_parts(rows.where("label = 0"), "text", toxic["part"]).toPandas().set_index("part")["n"]
    clearness = telling(toxic["n"].to_numpy(), clean.reindex(toxic["part"]).fillna(0).to_numpy(), n_toxic, n_clean)
    order = np.argsort(-clearness, kind="stable")[:FEATURES]
    parts = toxic["part"].to_numpy()[order[clearness[order] >= LEAST_G2]].tolist()
    place = {part: i for i, part in enumerate(parts)}

    @F.arrow_udf(T.ArrayType(T.ArrayType(T.IntegerType())))
    def bag(texts: pa.Array) -> pa.Array:
        known = Remembered(lambda token: [place[p] for p in parts_of(token) if p in place])
        found = [[[p for token in tokens for p in known[token]] for tokens in map(tokens_of, SENTENCE.findall(t or ""))] for t in texts.to_pylist()]
        return pa.array(found, pa.list_(pa.list_(pa.int32())))

    drawn = F.pmod(F.xxhash64("text", F.monotonically_increasing_id()), F.lit(n_toxic + n_clean)) < SAMPLE
    sample = rows.where(drawn).select(bag("text").alias("bag"), "label").limit(SAMPLE).collect()
    weights, sentence, empty = fit([r["bag"] for r in sample], np.array([r["label"] for r in sample]), len(parts))
    return ToxicityModel(dict(zip(parts, weights.tolist(), strict=True)), sentence, empty)


def tokens_of(sentence: str) -> set[str]:
    return set(sentence.lower().split())


OFFENCES = records(start=T.IntegerType(), end=T.IntegerType(), score=T.DoubleType())
JUDGED = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("sentences", OFFENCES)])


def judge(text: str | Column, model: ToxicityModel) -> Column:
    """A struct of ``score`` (0 to 1) and the offending ``sentences``: start, end and score of each, in
    code points.  A null text is empty; its score is what labels say of texts without any sign."""

    @F.arrow_udf(JUDGED)
    def judged(texts: pa.Array) -> pa.Array:
        weight = Remembered(lambda token: sum(model.weights.get(p, 0.0) for p in parts_of(token)))
        plain, limit = softplus(model.sentence), np.log(OFFENDING / (1 - OFFENDING))
        scores, found = [], []
        for value in texts:
            s, offences = softplus(model.empty), []
            for sentence in SENTENCE.finditer(value.as_py() or ""):
                more = sum(map(weight.__getitem__, tokens_of(sentence[0])))
                score = model.sentence + more
                s += softplus(score) if more else plain
                if score >= limit:
                    offences.append({"start": sentence.start(), "end": sentence.end(), "score": float(1 / (1 + np.exp(-score)))})
            scores.append(float(-np.expm1(-s)))
            found.append(offences)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(found, kind)], ["score", "sentences"])

    return judged(text)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a model that has not seen the labels of a third of them.

    It learns from at most ``SAMPLE`` of the other labels, so that their list can go to every task and
    only these texts are stored.
    """
    docs = table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    labels = table(spark, tables_dir, "labels").where("toxic is not null").where(~held_out).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    model = learn(stored(docs.join(F.broadcast(sample), "doc_id").select("text", "toxic"), "labelled-texts"))
    return docs.select("doc_id", held_out.alias("held_out"), judge("text", model).alias("found")).select(
        "doc_id",
        "held_out",
        "found.score",
        (F.col("found.score") >= TOXIC).cast("int").alias("predicted"),
        F.size("found.sentences").cast("long").alias("n_sentences"),
        F.array_join(F.transform("found.sentences", lambda s: F.concat_ws(":", s["start"].cast("string"), s["end"].cast("string"))), ",").alias("sentences"),
    )
