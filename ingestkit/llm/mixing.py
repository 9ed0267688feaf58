"""Mixing sources to target weights by weighted sampling without replacement.

Sources share a budget of words by weight, none beyond a number of epochs.  A source whose target
is at least its size is taken whole that many times first; the rest of its target is filled with
documents in the order of exponential keys divided by a quality weight (Efraimidis and Spirakis),
so better documents come early.  Running sums over a source are taken bucket by bucket of keys, and
only the bucket in which the budget ends is sorted.  All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingestkit.llm.shared import stored, table

SOURCE_WEIGHTS = (5, 2, 1)  # of the sources in code point order, repeating
BUDGET = 1.5  # of the words of all sources
MAX_EPOCHS = 2
BUCKETS = 512
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


def word_total(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality_weight(text: Column, size: Column) -> Column:
    """1 for plain prose, less the more symbols there are per word; always above 0."""
    symbols = F.length(text) - F.length(F.translate(text, SYMBOLS, ""))
    return F.when(size > 0, F.try_divide(size, size + 10 * symbols)).otherwise(1.0)


def order_key(key: Column, text: Column, weight: Column, seed: int) -> Column:
    """Exponential key of a document, the same on every run.  Only true copies have equal ones."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, text, F.lit(seed)), 12) + 0.5) / F.lit(2.0**52)
    return -F.log(uniform) / weight


def bucket_of(order: Column) -> Column:
    """Buckets in key order, ``BUCKETS`` for each factor of e.

    A quality weight only shifts the logarithm of an exponential key, whose density is 1/e at most.
    So whatever the weights are, a bucket holds under 1/1000 of a source's different documents.
    """
    return F.floor(F.log(order) * BUCKETS).cast("int")


def source_targets(sizes: DataFrame, weights=SOURCE_WEIGHTS, budget=BUDGET, max_epochs=MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to (source, source_size), one row per source.

    The budget is shared by weight.  A target stops at ``max_epochs`` times its source's size and the
    others share the excess by weight, until none is above.  In the order of size per weight the
    sources that stop come first, so one pass of running sums finds the share per weight.
    """
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod("rank", F.lit(len(weights))).cast("int") + 1)
    capped = ranked.select(
        "source", "source_size", weight.cast("double").alias("weight"), (max_epochs * F.col("source_size")).cast("double").alias("cap")
    )
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("cap") / F.col("weight"), "rank_name").rowsBetween(Window.unboundedPreceding, -1)
    named = capped.withColumn("rank_name", F.coalesce(F.concat(F.lit("s"), "source"), F.lit("")))
    shares = named.select(
        "*",
        (budget * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))).alias("left"),
        (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))).alias("open_weight"),
    ).withColumn("share", F.col("left") / F.col("open_weight"))
    # the first source whose share stays under its cap sets the share of all that follow
    level = F.min(F.when(F.col("share") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "rank_name", "share"))).over(everything)["share"]
    return shares.select(
        "source", "source_size", F.least(F.col("cap"), F.coalesce(level * F.col("weight"), F.col("cap"))).alias("target")
    )


def plan_mix(sized: DataFrame, max_epochs: int = MAX_EPOCHS, **shares) -> DataFrame:
    """One row per source: its size and target, whole ``epochs``, and where the rest ends:
    ``cut_bucket`` and ``cut_order``.  ``sized`` has source, size and order."""
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), max_epochs=max_epochs, **shares)
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")
    targets = stored(targets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")), "mix-targets")
    buckets = sized.groupBy("source", bucket_of(F.col("order")).alias("bucket")).agg(F.sum("size").alias("size"))
    running = Window.partitionBy("source").orderBy("bucket")
    ends = (
        buckets.withColumn("upto", F.sum("size").over(running)).alias("b")
        .join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")))
        .where((F.col("t.rest") > 0) & (F.col("b.upto") > F.col("t.rest")))
        .groupBy("t.source").agg(F.min(F.struct("b.bucket", (F.col("t.rest") - F.col("b.upto") + F.col("b.size")).alias("room"))).alias("end"))
        .select(F.col("source").alias("end_source"), "end.*")
    )
    ends = stored(ends, "mix-ends")
    # documents with equal keys are taken or left together
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("order"))
    cuts = (
        sized.join(ends, F.col("source").eqNullSafe(F.col("end_source")) & (bucket_of(F.col("order")) == F.col("bucket")))
        .select("source", "order", "room", upto.alias("upto"))
        .groupBy("source").agg(F.min(F.struct(F.abs(F.col("upto") - F.col("room")).alias("miss"), "order", "room")).alias("best"))
        .select(F.col("source").alias("cut_source"), F.when(F.col("best.miss") < F.col("best.room"), F.col("best.order")).alias("cut_order"))
    )
    return stored(
        targets.join(ends, F.col("source").eqNullSafe(F.col("end_source")), "left")
        .join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left")
        .select(F.col("source").alias("plan_source"), "source_size", "target", "epochs", F.col("bucket").alias("cut_bucket"), "cut_order"),
        "mix-plan",
    )


def copies_taken(order: Column) -> Column:
    """How often the plan's row for a document's source takes the document."""
    bucket = bucket_of(order)
    # without a cut whole epochs make up the target
    inside = (bucket < F.col("cut_bucket")) | ((bucket == F.col("cut_bucket")) & (order <= F.col("cut_order")))
    return F.col("epochs") + F.when(inside, 1).otherwise(0)


def measured(docs: DataFrame, keep: Column, text: str, key: str, source: str, seed: int) -> DataFrame:
    """``kept``, source, size and order of every document, stored: each text is measured once."""
    sized = docs.select(
        keep.alias("kept"), F.col(key).alias("id"), F.col(source).alias("source"), F.col(text).alias("text"), word_total(F.col(text)).alias("size")
    )
    order = order_key(F.col("id"), F.col("text"), quality_weight(F.col("text"), F.col("size")), seed)
    return stored(sized.select("kept", "source", "size", order.alias("order")), "mix-sizes")


def mix_amounts(docs: DataFrame, text: str = "text", key: str = "doc_id", source: str = "source", seed: int = 11, **shares) -> DataFrame:
    """(key, size, source_size, target, taken) for each row of ``docs``, in words.

    Null texts have size 0.  A null source is a source, the last in order.  Rows with equal keys and
    texts are taken equally often.
    """
    sized = measured(docs, F.col(key), text, key, source, seed)
    plan = plan_mix(sized, **shares)
    return sized.join(plan, F.col("source").eqNullSafe(F.col("plan_source")), "left").select(
        F.col("kept").alias(key), "size", "source_size", "target", (F.col("size") * copies_taken(F.col("order"))).alias("taken")
    )


def mix(docs: DataFrame, text: str = "text", key: str = "doc_id", source: str = "source", seed: int = 11, **shares) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as the mix takes it."""
    sized = measured(docs, F.struct(*docs.columns), text, key, source, seed)
    plan = plan_mix(sized.drop("kept"), **shares)
    return (
        sized.join(plan, F.col("source").eqNullSafe(F.col("plan_source")))
        .select("kept", copies_taken(F.col("order")).alias("copies"))
        .where("copies > 0")
        .select("kept", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("kept.*")
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    return mix_amounts(table(spark, tables_dir, "documents"))
