"""Secrets in texts: known patterns, and strings that are formatted like known credentials.

Three patterns find assigned passwords and tokens, access keys and long hexadecimal strings.  What
they find labels the credentials of this corpus; from a bounded sample of each kind a
probabilistic automaton is inferred (``automata``).  Every other string, unless far shorter than all
known credentials, is then scored by each automaton.  One that is as likely as real credentials are, and
far likelier than as an ordinary string of this corpus, is reported as well.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.llm.automata import Automaton
from ingestkit.llm.shared import FINDS, FINDS_ARROW, LONG_WORD, count_kind, finds_text, records, stored, table

KINDS = ("assign", "access", "hex", "format")

KEY_WORDS = ("passw", "secret", "token", "api")
ASSIGN = re.compile(
    r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([a-z0-9+/_.=-]+)",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
SHORTEST = 6
STRING_CHARS = "[A-Za-z0-9+/_=-]"
ORDINARY = re.compile(f"(?<!{STRING_CHARS}){STRING_CHARS}{{{SHORTEST},}}")
MAX_TRAINING_CHARS = 200
SLACK = 0.2  # likelihoods of one format lie close together; a shorter string scores a little less
ODDS = 100  # credentials are rare among the strings of texts


def known_secrets(text: str) -> list[tuple[int, int, str, int, str]]:
    """(start, place of kind, kind, end, credential) of every pattern match, in order."""
    found = []
    lower = text.lower()
    if any(word in lower for word in KEY_WORDS):
        found += [
            (m.start(), 0, "assign", m.end(), m.group(1)) for m in ASSIGN.finditer(text) if len(m.group(1)) >= SHORTEST
        ]
    if "AKIA" in text:
        found += [(m.start(), 1, "access", m.end(), m.group()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, "hex", m.end(), m.group()) for m in HEX.finditer(text)]
    return sorted(found)


def outside(strings: Iterable[re.Match], found: list) -> Iterator[re.Match]:
    """The strings that touch no pattern match.  Both come in order of their starts."""
    covered: list[list[int]] = []
    for start, _, _, end, _ in found:
        if covered and start <= covered[-1][1]:
            covered[-1][1] = max(end, covered[-1][1])
        else:
            covered.append([start, end])
    at = 0
    for m in strings:
        while at < len(covered) and covered[at][1] <= m.start():
            at += 1
        if at == len(covered) or covered[at][0] >= m.end():
            yield m


STRINGS = records(kind=T.StringType(), value=T.StringType())
STRINGS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())]))


@F.arrow_udf(STRINGS)
def examples(texts: pa.Array) -> pa.Array:
    """The credentials of each text by kind, and one ordinary string of it, with no kind."""
    out = []
    for text in texts.to_pylist():
        found = known_secrets(text) if text else []
        strings = [{"kind": f[2], "value": f[4]} for f in found]
        # a place that depends on the text alone, so that each run picks the same string
        m = text and ORDINARY.search(text, zlib.crc32(text.encode("utf-8", "replace")) % len(text))
        if m and next(outside([m], found), None):
            strings.append({"kind": None, "value": m.group()})
        out.append(strings)
    return pa.array(out, STRINGS_ARROW)


class Formats:
    """One automaton per kind of credential, with the likelihood that real ones reach, and one for
    ordinary strings."""

    def __init__(self, labelled: dict[str, list[str]], ordinary: list[str] = (), reach: float = 0.05):
        """Every fourth credential is held out; all but the share ``reach`` of these score above
        the threshold, less ``SLACK``.  A kind with fewer than eight examples teaches nothing."""
        self.known: list[tuple[Automaton, float, int]] = []
        self.ordinary = Automaton(sorted(ordinary)) if len(ordinary) >= 8 else None
        self.judged: dict[str, bool] = {}
        for kind in sorted(labelled):
            values = sorted(set(labelled[kind]))
            if len(values) < 8:
                continue
            held = values[::4]
            model = Automaton([v for i, v in enumerate(values) if i % 4])
            scores = sorted(model.likelihood(v) for v in held)
            # part of a credential still gives much of it away
            shortest = max(SHORTEST, min(map(len, values)) // 2)
            self.known.append((model, scores[int(reach * len(scores))] - SLACK, shortest))
        self.strings = re.compile(f"{STRING_CHARS}{{{min((n for *_, n in self.known), default=SHORTEST)},}}")

    def fits(self, value: str) -> bool:
        """Whether the string is as likely as real credentials of a kind, and ``ODDS`` times likelier
        as one of these than as an ordinary string."""
        if value in self.judged:
            return self.judged[value]
        scores = [
            score
            for model, least, length in self.known
            if len(value) >= length and (score := model.likelihood(value)) >= least
        ]
        fit = bool(scores)
        if fit and self.ordinary:
            fit = (max(scores) - self.ordinary.likelihood(value)) * (len(value) + 1) > math.log(ODDS)
        if len(value) <= LONG_WORD:
            if len(self.judged) >= 100_000:
                self.judged.clear()
            self.judged[value] = fit
        return fit

    def find(self, text: str, found: list) -> list[tuple[int, int]]:
        """(start, end) of the strings outside all pattern matches that have a credential's format."""
        if not self.known:
            return []
        return [m.span() for m in outside(self.strings.finditer(text), found) if self.fits(m.group())]


def learn_formats(strings: DataFrame, per_kind: int = 400, ordinary: int = 2000) -> Formats:
    """Formats from at most ``per_kind`` distinct credentials of each kind and ``ordinary`` other
    strings, none over ``MAX_TRAINING_CHARS`` characters.

    ``strings`` has columns kind and value.  The sample is the values with the smallest hashes, so
    it is spread over all rows and the same on each run.
    """

    def sample(rows: DataFrame, most: int) -> list[str]:
        return [row[0] for row in rows.select("value").distinct().orderBy(F.xxhash64("value"), "value").limit(most).collect()]

    values = strings.where(F.length("value") <= MAX_TRAINING_CHARS)
    labelled = {kind: sample(values.where(F.col("kind") == kind), per_kind) for kind in KINDS[:3]}
    return Formats(labelled, sample(values.where("kind is null"), ordinary))


def scan(text: Column, formats: Formats) -> Column:
    """A struct of ``base``, the pattern matches, and ``finds``, these and strings of a learned format."""

    @F.arrow_udf(T.StructType([T.StructField("base", FINDS), T.StructField("finds", FINDS)]))
    def find(texts: pa.Array) -> pa.Array:
        base, finds = [], []
        for value in texts.to_pylist():
            found = known_secrets(value) if value else []
            known = [f[:4] for f in found]
            more = [(start, 3, "format", end) for start, end in formats.find(value, found)] if value else []
            for out, spans in ((base, known), (finds, sorted(known + more))):
                out.append([dict(zip(("start", "place", "kind", "end"), span, strict=True)) for span in spans])
        return pa.StructArray.from_arrays([pa.array(base, FINDS_ARROW), pa.array(finds, FINDS_ARROW)], names=["base", "finds"])

    return find(text)


def find_secrets(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns, ``base`` (pattern matches) and ``finds`` (these and strings of a learned
    format).

    One row comes back per row of ``docs``, repeated rows and null keys included; a null text has
    no finds.  A kept column named ``base`` or ``finds`` is replaced.
    """
    keep = tuple(c for c in keep if c not in ("base", "finds"))
    known = stored(docs.select(F.inline(examples(F.col(text)))), "secret-examples")
    scanned = docs.select(F.struct(*keep).alias("kept"), scan(F.col(text), learn_formats(known)).alias("scan"))
    return stored(scanned.select("kept", "scan.*"), "secret-scan").select("kept.*", "base", "finds")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finds of every document: counts by kind, a digest of the pattern matches, and all finds."""
    found = find_secrets(table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        *[count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(finds_text(F.col("base")), 256).alias("base_sha256"),
        finds_text(F.col("finds")).alias("spans"),
    )
