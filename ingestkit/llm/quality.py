"""Quality rules as a short-circuit cascade.

Every rule rejects some kinds of junk at some cost.  A bounded sample of the texts tells how long
each rule takes and how many texts it rejects; the rules then run in the order of rejections per
second, and a text is done with at its first rejection.  The order changes only the time taken:
a text is kept if and only if no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.llm.shared import table

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class TextFigures:
    """Figures of one text, each computed when first asked for."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def data(self) -> bytes:
        return self.text.encode()

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(self.text.count(c) for c in SPACE)

    @cached_property
    def n_symbols(self) -> int:
        return len(self.data) - len(self.data.translate(None, SYMBOLS))

    @cached_property
    def n_upper(self) -> int:
        return len(self.data) - len(self.data.translate(None, UPPER))

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines that hold a word and equal an earlier line."""
        lines = [line for line in self.text.split("\n") if line.strip(SPACE)]
        return len(lines) - len(set(lines))

    @cached_property
    def n_lines(self) -> int:
        return sum(1 for line in self.text.split("\n") if line.strip(SPACE))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words that stand in a run of three words which occurs at least twice."""
        n = self.n_words
        if n < 4:
            return 0
        ids: dict[bytes, int] = {}
        code = np.fromiter((ids.setdefault(w, len(ids)) for w in self.words), np.int64, n)
        pairs = code[:-1] * len(ids) + code[1:]
        if len(ids) > 2_000_000:  # three word numbers side by side would not fit 64 bits
            pairs = np.unique(pairs, return_inverse=True)[1]
        runs = pairs[:-1] * len(ids) + code[2:]
        order = np.argsort(runs, kind="stable")
        same = runs[order[1:]] == runs[order[:-1]]
        again = np.zeros(n - 2, dtype=bool)
        again[order[1:][same]] = True
        again[order[:-1][same]] = True
        inside = np.zeros(n, dtype=bool)
        for shift in range(3):
            inside[shift : n - 2 + shift] |= again
        return int(inside.sum())


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[TextFigures], bool]


RULES = (
    Rule("few_words", lambda t: t.n_words < 50),
    Rule("repeated_word_runs", lambda t: 100 * t.n_repeat_words > 50 * t.n_words),
    Rule("symbols", lambda t: 100 * t.n_symbols > 30 * t.n_words),
    Rule("capitals", lambda t: 100 * t.n_upper > 40 * t.word_chars),
    Rule("repeated_lines", lambda t: 100 * t.n_dup_lines > 50 * t.n_lines),
    Rule("word_length", lambda t: not 2 * t.n_words <= t.word_chars <= 25 * t.n_words),
)
BASE_RULES = ("few_words", "repeated_word_runs")


def order_rules(texts: list[str | None], rules: tuple[Rule, ...] = RULES) -> tuple[Rule, ...]:
    """The rules by texts rejected per second, measured on ``texts``; given order for no texts."""

    def worth(rule: Rule) -> float:
        figures = [TextFigures(text) for text in texts]
        began = time.perf_counter()
        rejected = sum(rule.rejects(f) for f in figures)
        return rejected / max(time.perf_counter() - began, 1e-9)

    return tuple(sorted(rules, key=worth, reverse=True))


def plan_cascade(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES, sample_rows: int = 500) -> tuple[Rule, ...]:
    """Order the rules on a sample of at most ``sample_rows`` texts.  Spark stops scanning once it
    has them, so the cost does not grow with the table."""
    rows = docs.select(text).sample(fraction=0.2, seed=7).limit(sample_rows).collect()
    return order_rules([row[0] for row in rows], rules)


def passes(text: str | Column, rules: tuple[Rule, ...]) -> Column:
    """True for a text that no rule rejects; the rules run in order up to the first rejection.
    A null text counts as empty."""

    @F.arrow_udf("boolean")
    def kept(texts: pa.Array) -> pa.Array:
        return pa.array(
            [not any(rule.rejects(t) for rule in rules) for t in map(TextFigures, texts.to_pylist())],
            pa.bool_(),
        )

    return kept(text)


def keep_good(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows whose text passes every rule, with all their columns."""
    return docs.where(passes(F.col(text), plan_cascade(docs, text, rules)))


def judge(text: str | Column, rules: tuple[Rule, ...]) -> Column:
    """A struct of a text's figures and the verdict of the cascade.

    ``base_failed`` is the verdict of the rules in ``BASE_RULES``; ``kept`` that of all of them.
    The figures are needed for every text here, so rules reuse what is already counted.
    """
    base = tuple(r for r in rules if r.name in BASE_RULES)
    rest = tuple(r for r in rules if r.name not in BASE_RULES)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    @F.arrow_udf("struct<" + ",".join(f"{c}:long" for c in counts) + ",base_failed:boolean,kept:boolean>")
    def judged(texts: pa.Array) -> pa.Array:
        columns: dict[str, list] = {c: [] for c in (*counts, "base_failed", "kept")}
        for t in map(TextFigures, texts.to_pylist()):
            for c in counts:
                columns[c].append(getattr(t, c))
            failed = any(rule.rejects(t) for rule in base)
            columns["base_failed"].append(failed)
            columns["kept"].append(not failed and not any(rule.rejects(t) for rule in rest))
        return pa.StructArray.from_arrays(
            [pa.array(v, pa.int64() if c in counts else pa.bool_()) for c, v in columns.items()],
            names=list(columns),
        )

    return judged(text)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures and verdict of every document."""
    docs = table(spark, tables_dir, "documents")
    return docs.select("doc_id", judge("text", plan_cascade(docs)).alias("q")).select("doc_id", "q.*")
