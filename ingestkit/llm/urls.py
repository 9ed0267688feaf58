"""Web address filter: host and path rules, and boosted trees for addresses without a rule.

The trees look at how an address is written: length, depth, digits, entropy, parameters, and how
often its suffix was blocked.  They learn from labelled addresses.  Where there are none, a bounded
sample of pages is labelled by what the pages hold: shouting and strings of symbols are junk.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.llm.shared import stored, table

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SAMPLE_ROWS = 20_000
LEAF_ROWS = 10  # fewer addresses alike are chance


@dataclass(frozen=True)
class UrlRule:
    """Covers a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, ASCII capitals lowered."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), CAPITALS, SMALL)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); null if none does."""
    fits = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: (-len(r.name), r.name))
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """How an address is written, as numbers.  A null address reads as an empty one."""
    url = F.coalesce(url, F.lit(""))
    length = F.length(url)
    some = F.greatest(length, F.lit(1))
    chars = F.array_distinct(F.split(url, ""))
    share = F.transform(chars, lambda c: (length - F.length(F.replace(url, c, F.lit("")))) / some)
    entropy = F.aggregate(
        F.filter(share, lambda p: p > 0), F.lit(0.0), lambda total, p: total - p * F.log2(p)
    )
    return {
        "length": length,
        "host_length": F.length(host),
        "host_depth": F.size(F.split(host, r"\.")),
        "host_hyphens": F.length(host) - F.length(F.translate(host, "-", "")),
        "path_depth": F.length(path) - F.length(F.translate(path, "/", "")),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / some,
        "entropy": entropy,
        "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")),
        "secure": F.startswith(url, F.lit("https:")).cast("int"),
    }


def is_junk(html: Column) -> Column:
    """Whether a page's visible text has more than one symbol to ten words, or more capitals than
    small letters.  A page without words is not junk."""
    seen = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    seen = F.regexp_replace(seen, "&(amp|lt|gt);", "&")
    words = F.regexp_count(seen, F.lit(r"\S+"))
    symbols = F.regexp_count(seen, F.lit(r"[#*$%&|<>]"))
    capitals, small = F.regexp_count(seen, F.lit("[A-Z]")), F.regexp_count(seen, F.lit("[a-z]"))
    return F.coalesce((symbols * 10 > words) | (capitals > small), F.lit(False))


def sample_urls(urls: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` distinct addresses, those with the smallest hashes."""
    return urls.where("url is not null").select("url").distinct().orderBy(F.xxhash64("url"), "url").limit(rows)


def labels_from_pages(pages: DataFrame, url: str = "url", html: str = "html", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(url, blocked) of a sample of pages; an address with several pages is blocked if one is junk."""
    named = pages.select(F.col(url).alias("url"), F.col(html).alias("html"))
    judged = named.join(F.broadcast(sample_urls(named, sample_rows)), "url", "left_semi").select("url", is_junk(F.col("html")).alias("blocked"))
    return judged.groupBy("url").agg(F.max("blocked").alias("blocked"))


class UrlModel:
    """Boosted trees over lexical features and suffix statistics."""

    def __init__(self, labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, trees: int = 20, depth: int = 4):
        """``labelled`` has url and blocked (boolean).  At most ``sample_rows`` distinct addresses
        are learned from, those with the smallest hashes: the trees from two thirds, the suffix
        statistics from the rest, so that these say as much of new addresses as of learned ones.
        Where only one verdict occurs, it is given to all; with no labels, everything is allowed."""
        sample = stored(
            labelled.where("url is not null and blocked is not null").groupBy("url").agg(F.max("blocked").alias("blocked"))
            .orderBy(F.xxhash64("url"), "url").limit(sample_rows),
            "labelled-urls",
        )
        for_suffixes = F.pmod(F.xxhash64("url", F.lit(1)), F.lit(3)) == 0
        taught = sample.where(~for_suffixes)
        seen = {row["blocked"] for row in taught.select("blocked").distinct().collect()}
        self.constant = None if len(seen) == 2 else float(True in seen)
        # no more suffixes than sampled addresses; a few blocked ones do not condemn a suffix
        self.suffixes = (
            sample.where(for_suffixes).groupBy(self._suffix(host_of(F.col("url"))).alias("url_suffix"))
            .agg(((F.sum(F.col("blocked").cast("int")) + 1) / (F.count(F.lit(1)) + 2)).alias("suffix_blocked"))
        )
        if self.constant is None:
            self.trees = GBTClassifier(
                labelCol="label", featuresCol="url_features", maxIter=trees, maxDepth=depth, minInstancesPerNode=LEAF_ROWS, seed=7
            ).fit(self._features(taught.withColumn("label", F.col("blocked").cast("double"))))

    @staticmethod
    def _suffix(host: Column) -> Column:
        return F.substring_index(host, ".", -2)

    def _features(self, urls: DataFrame) -> DataFrame:
        host, path = host_of(F.col("url")), path_of(F.col("url"))
        numbers = lexical_features(F.col("url"), host, path)
        known = urls.withColumn("url_suffix", self._suffix(host)).join(F.broadcast(self.suffixes), "url_suffix", "left")
        named = known.withColumns({name: value.cast("double") for name, value in numbers.items()}).fillna(0.5, ["suffix_blocked"])
        return VectorAssembler(inputCols=[*numbers, "suffix_blocked"], outputCol="url_features").transform(named)

    def score(self, urls: DataFrame) -> DataFrame:
        """``urls`` (url and one struct column, kept) with ``block_chance``."""
        if self.constant is not None:
            return urls.withColumn("block_chance", F.lit(self.constant))
        scored = self.trees.transform(self._features(urls))
        return scored.select("url", "kept", vector_to_array("probability")[1].alias("block_chance"))


def filter_urls(
    pages: DataFrame, url: str = "url", keep: tuple[str, ...] = ("page_id",), rules: tuple[UrlRule, ...] = RULES,
    labelled: DataFrame | None = None, html: str = "html",
) -> DataFrame:
    """``keep`` columns, host, path, rule, verdict and block_chance for each row of ``pages``.

    The longest fitting rule decides; else the model does.  Without ``labelled`` (url, blocked) the
    model learns from the pages in column ``html``; without that too, it allows all.  Null and malformed addresses have an empty host and
    path and are judged by the model.
    """
    new = ("host", "path", "rule", "verdict", "block_chance")
    keep = tuple(c for c in keep if c not in new)
    if labelled is None:
        labelled = labels_from_pages(pages if html in pages.columns else pages.withColumn(html, F.lit(None).cast("string")), url, html)
    scored = UrlModel(labelled).score(pages.select(F.col(url).alias("url"), F.struct(*keep).alias("kept")))
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    judged = scored.select("kept", host.alias("host"), path.alias("path"), "block_chance").withColumn(
        "fit", matching_rule(F.col("host"), F.col("path"), rules)
    )
    guess = F.when(F.col("block_chance") > 0.5, "block").otherwise("allow")
    return judged.select(
        "kept.*", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", guess).alias("verdict"), "block_chance"
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's address."""
    return filter_urls(table(spark, tables_dir, "pages"))
