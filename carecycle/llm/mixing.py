"""Mixing the sources of a corpus to target weights.

Each source is to supply a share of the mix in proportion to its weight, but no
more than it holds times the number of epochs allowed. What a capped source
cannot supply goes to the others by weight, as water fills the vessels that are
not full yet. A target becomes whole passes over the source and one partial pass
over a seeded selection of its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecycle.llm.common import WORD, read_table
from carecycle.session import written

#: Documents of a source are first added up in so many equal ranges of their draw number.
RANGES = 4096


def number_of_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def draw_number(seed: int, *parts: str) -> Column:
    """A fixed number from 0 to 2^63 - 1 that orders the documents of a source at random."""
    return F.xxhash64(F.lit(seed), *parts).bitwiseAND(F.lit((1 << 63) - 1))


def water_fill(sources: DataFrame, max_epochs: float, total: float | None = None) -> DataFrame:
    """``sources`` (``source``, ``source_size``, ``weight``; one row each) with its ``target``.

    Targets are ``weight`` times a common level, or ``max_epochs`` times the size
    where that is less, and add up to ``total`` (by default the size of all
    sources; less only if every source is capped).
    """
    ratio = F.col("cap") / F.col("weight")
    everything = Window.partitionBy()
    fullest_last = Window.orderBy("ratio", F.asc_nulls_last("source"))
    before = fullest_last.rowsBetween(Window.unboundedPreceding, -1)
    onward = fullest_last.rowsBetween(0, Window.unboundedFollowing)
    wanted = F.sum("source_size").over(everything) if total is None else F.lit(float(total))
    level = (F.col("wanted") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    return (sources.withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
            .withColumn("ratio", ratio).withColumn("wanted", wanted).withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(everything))
            .withColumn("target", F.least("cap", F.col("weight") * F.col("level")))
            .drop("cap", "ratio", "wanted", "level"))


def plan_mix(sized: DataFrame, weight: Column, max_epochs: float, total: float | None = None) -> DataFrame:
    """How often to take the documents of each source: one row per source, written to the shared folder.

    ``sized`` has a row per document: ``source``, ``size`` and ``draw`` (see
    :func:`draw_number`). ``weight`` may use ``place``, the place of the source in
    code point order (from 0, NULL last). Every document is taken ``passes``
    times, and once more if its draw number is at most ``last_draw``, chosen so
    that the extra documents come as near to the rest of the target as whole
    documents can.
    """
    width = (1 << 63) // RANGES
    ranges = written(sized.groupBy("source", F.floor(F.col("draw") / width).cast("int").alias("range"))
                     .agg(F.sum("size").alias("size")), "mix")
    totals = ranges.groupBy("source").agg(F.sum("size").alias("source_size"))
    placed = totals.withColumn("place", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    targets = water_fill(placed.withColumn("weight", weight.cast("double")), max_epochs, total)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = written(
        targets.withColumn("passes", F.floor(epochs).cast("int"))
        .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")).drop("place"), "mix")

    t = targets.select(F.col("source").alias("of"), "rest")
    in_order = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    cut = (ranges.withColumn("before", F.coalesce(F.sum("size").over(in_order), F.lit(0)))
           .join(t, F.col("source").eqNullSafe(F.col("of")))
           .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("size")))
           .select("of", "range", "before", "rest"))
    one_by_one = Window.partitionBy("of").orderBy("draw").rangeBetween(Window.unboundedPreceding, 0)
    last = (sized.join(cut, F.col("source").eqNullSafe(F.col("of"))
                       & (F.floor(F.col("draw") / width).cast("int") == F.col("range")))
            .withColumn("up_to", F.col("before") + F.sum("size").over(one_by_one))
            .groupBy("of", "range")
            .agg(F.max(F.when(F.col("up_to") - F.col("size") / 2 <= F.col("rest"), F.col("draw"))).alias("draw"))
            .select("of", F.coalesce("draw", F.col("range") * F.lit(width) - 1).alias("last_draw")))
    return written(targets.join(last, F.col("source").eqNullSafe(F.col("of")), "left").drop("of", "rest")
                   .fillna(-1, ["last_draw"]), "mix")


def draws(docs: DataFrame, plan: DataFrame, source: str, draw: Column, into: str = "times") -> DataFrame:
    """``docs`` with the number of times that the mix takes each document."""
    chosen = plan.select(*[F.col(c).alias(f"_{n}") for c, n in (
        ("source", "of"), ("passes", "passes"), ("last_draw", "last_draw"))])
    return (docs.withColumn("_draw", draw).join(chosen, F.col(source).eqNullSafe(F.col("_of")))
            .withColumn(into, F.col("_passes") + F.when(F.col("_draw") <= F.col("_last_draw"), 1).otherwise(0))
            .drop("_of", "_draw", "_passes", "_last_draw"))


def repeating_weights(*weights: float) -> Column:
    """The weights, dealt in turn to the sources in code point order."""
    return F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("place") % len(weights) + 1)


def mixed_documents(docs: DataFrame, weight: Column, source: str = "source", text: str = "text",
                    key: str = "doc_id", max_epochs: float = 3, seed: int = 0) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as its source's target asks for.

    Documents without a source are a source of their own. Size is counted in
    words; a document without words never matters for a target but is passed
    on with its source.
    """
    draw = draw_number(seed, key, text)
    sized = written(docs.select(F.col(source).alias("source"), number_of_words(F.col(text)).alias("size"),
                                draw.alias("draw")), "mix")
    taken = draws(docs, plan_mix(sized, weight, max_epochs), source, draw, "_times")
    return taken.withColumn("_times", F.explode(F.array_repeat(F.lit(0), F.col("_times")))).drop("_times")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Size, target of the source and words taken of every document, for source weights 1, 2, 3 in turn."""
    docs = read_table(spark, folder, "documents")
    sized = written(docs.select("doc_id", number_of_words(F.col("text")).alias("size"), "source",
                                draw_number(0, "doc_id", "text").alias("draw")), "mix")
    plan = plan_mix(sized, repeating_weights(1, 2, 3), max_epochs=3)
    taken = draws(sized, plan, "source", F.col("draw"))
    of_source = plan.select(F.col("source").alias("of"), "source_size", "target")
    return (taken.join(of_source, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken")))
