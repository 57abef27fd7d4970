"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a budget of words.  Complete passes over a source come first; the
rest of its budget is filled with documents in the order of exponential keys,
``-ln(u) / quality``, so that better documents tend to come earlier.  ``u`` is a hash
of the document, so reruns agree.

No source is sorted as a whole.  Keys fall into bins, word counts are summed per
bin, and only the one bin in which a source's budget ends is put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import materialize
from tidemark.sources.tables import read_table

MOST_PASSES = 3
BINS = 4096
LEAST_QUALITY = 0.1
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """The number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_quality(text: Column) -> Column:
    """A weight from 0.1 to 1: the share of letters and spaces in the text, squared."""
    plain = F.try_divide(F.length(F.regexp_replace(text, r"[!-@\[-`{-~]+", "")), F.length(text))
    return F.greatest(F.lit(LEAST_QUALITY), F.coalesce(plain * plain, F.lit(0.0)))


def source_targets(sizes: DataFrame, most_passes: int = MOST_PASSES) -> DataFrame:
    """``sizes (source, source_size)`` with each source's ``target`` in words.

    Sources by code point, null last, weigh 1, 2, 3, repeating, and share the total
    size.  A target stops at ``most_passes`` times its source's size; the excess is
    shared by weight among the rest until no target is above.  That ends at one
    level ``x`` with ``target = min(most_passes * size, x * weight)``, found here
    from running sums over the sources in the order in which they fill up.
    """
    in_order = Window.orderBy(F.col("source").isNull(), F.col("source"))  # a row per source
    weight = ((F.row_number().over(in_order) - 1) % 3 + 1).cast("double")
    cap = F.col("source_size") * F.lit(float(most_passes))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    before, everything = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (sizes.withColumns({"weight": weight, "cap": cap})
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level")))
                        .over(everything))
            .select("source", "source_size",
                    F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target")))


def _with_key(docs: DataFrame) -> DataFrame:
    """``docs`` with each row's word count ``__size``, exponential key ``__key`` and its ``__bin``.

    There are ``BINS`` squared bins.  They are even for the lowest quality, and for any
    other hold at most ten times as much.
    """
    identity = F.xxhash64(F.col("doc_id"), F.col("text"))
    uniform = (F.pmod(F.xxhash64(identity, F.lit(9)), F.lit(1 << 53)) + 0.5) / float(1 << 53)
    return (docs.withColumn("__size", word_count(F.col("text")))
            .withColumn("__key", -F.log(uniform) / text_quality(F.col("text")))
            .withColumn("__bin", F.floor((1 - F.exp(-LEAST_QUALITY * F.col("__key"))) * BINS * BINS).cast("int")))


def _per_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on equal sources, where null equals null; the right side's ``source`` goes."""
    other = right.withColumnRenamed("source", "__other")
    return left.join(other, F.col("source").eqNullSafe(F.col("__other")), how).drop("__other")


def _end_bins(bins: DataFrame, budgets: DataFrame) -> DataFrame:
    """``budgets`` with the bin in which each ends, and the words ``before`` it.

    ``bins`` has ``source, bin, bin_size``; ``budgets`` has the words before a source's
    first bin as ``before``.
    """
    until = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.col("before") + F.col("after") - F.col("bin_size")
    end = F.min(F.when(F.col("before") + F.col("after") > F.col("rest"),
                       F.struct(F.col("bin").alias("end_bin"), start.alias("before"))))
    kept = ["source", "source_size", "target", "passes", "rest"]
    return (_per_source(bins.withColumn("after", F.sum("bin_size").over(until)), budgets)
            .groupBy(*kept).agg(end.alias("end")).select(*kept, "end.*"))


def source_budgets(rows: DataFrame, most_passes: int = MOST_PASSES) -> DataFrame:
    """One row per source: its size, target, complete passes, and where the last pass ends.

    ``rows`` has ``doc_id, source, __size, __key, __bin``.  The last pass takes all
    rows of the bins before ``end_bin``, and those of ``end_bin`` up to ``last`` in the
    order of ``__key, doc_id``.  ``moved`` is a row that changes sides.  The end is found among groups of ``BINS`` bins, then among
    the bins of one group, so that few rows need an order.
    """
    group = F.floor(F.col("__bin") / BINS).cast("int")
    bins = materialize(rows.groupBy("source", group.alias("bin")).agg(F.sum("__size").alias("bin_size")), "mix-bins")
    sizes = bins.groupBy("source").agg(F.sum("bin_size").alias("source_size"))
    targets = source_targets(sizes, most_passes).withColumn(
        "passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    ).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")).withColumn("before", F.lit(0).cast("long"))
    groups = materialize(_end_bins(bins, targets), "mix-groups")
    finer = (_per_source(rows, groups.select("source", "end_bin")).where(group == F.col("end_bin"))
             .groupBy("source", F.col("__bin").alias("bin")).agg(F.sum("__size").alias("bin_size")))
    ends = materialize(_end_bins(finer, groups.drop("end_bin"))
                       .unionByName(groups.where("end_bin is null")), "mix-ends")

    peers = Window.partitionBy("source").orderBy("__key", "doc_id")  # rows alike are taken together
    middle = F.col("before") + F.sum("__size").over(peers) - F.col("__size") / 2
    last = (_per_source(rows, ends).where("__bin = end_bin")
            .withColumn("taken", middle <= F.col("rest")).where("taken")
            .groupBy("source").agg(F.max(F.struct("__key", "doc_id")).alias("last")))
    budgets = materialize(_per_source(ends, last, "left").drop("before"), "mix-ends")

    # Whole documents leave a gap; the one document that closes it best changes sides.
    placed = _with_budget(rows, budgets).withColumn("__within", _within())
    gaps = placed.groupBy("source").agg((F.max("__budget.rest") - F.sum(
        F.when(F.col("__within"), F.col("__size")).otherwise(0))).alias("gap"))
    left_over = F.abs(F.col("gap") - F.when(F.col("__within"), -F.col("__size")).otherwise(F.col("__size")))
    moved = (_per_source(placed.where("__size > 0 and __budget.rest > 0"), gaps).withColumn("__left", left_over)
             .where(F.col("__left") < F.abs("gap"))
             .groupBy("source").agg(F.min(F.struct("__left", "__key", "doc_id")).alias("moved"))
             .select("source", F.struct("moved.__key", "moved.doc_id").alias("moved")))
    return materialize(_per_source(budgets, moved, "left").drop("rest"), "mix-budgets")


def _with_budget(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """``rows`` with their source's budget as ``__budget``."""
    budget = budgets.select("source", F.struct(*(x for x in budgets.columns if x != "source")).alias("__budget"))
    return _per_source(rows, budget, "left")


def _within() -> Column:
    """Whether the last pass over a row's source reaches the row."""
    place = F.struct("__key", "doc_id")
    return F.coalesce((F.col("__bin") < F.col("__budget.end_bin")) | (
        (F.col("__bin") == F.col("__budget.end_bin")) & (place <= F.col("__budget.last"))), F.lit(False))


def _with_times(rows: DataFrame, budgets: DataFrame, most_passes: int) -> DataFrame:
    """``rows`` with their source's budget as ``__budget`` and how often each enters the mix as ``__times``."""
    moved = F.coalesce(F.struct("__key", "doc_id") == F.col("__budget.moved"), F.lit(False))
    times = F.least(F.lit(most_passes), F.col("__budget.passes") + F.when(_within() != moved, 1).otherwise(0))
    return _with_budget(rows, budgets).withColumn(
        "__times", F.when(F.col("__size") == 0, 1).otherwise(times).cast("int"))


def _sized(docs: DataFrame) -> DataFrame:
    return materialize(_with_key(docs.select("doc_id", "source", "text")).drop("text"), "mix-sizes")


def plan_mix(docs: DataFrame, most_passes: int = MOST_PASSES) -> DataFrame:
    """How often each row of ``docs (doc_id, text, source, ...)`` enters the mix.

    Returns ``doc_id, size, source_size, target, taken, times`` with
    ``taken = times * size``, one row per input row.  Documents stay whole, so a
    source's taken words differ from its target by at most half of the document at
    which its budget ends, and by less if adding or leaving out one other document helps.  Rows without words have size 0 and are kept once.  Rows
    alike in ``doc_id`` and text are taken together.  A null source is a source.
    """
    rows = _sized(docs)
    return _with_times(rows, source_budgets(rows, most_passes), most_passes).select(
        "doc_id", F.col("__size").alias("size"), "__budget.source_size", "__budget.target",
        (F.col("__times") * F.col("__size")).alias("taken"), F.col("__times").alias("times"))


def mix_documents(docs: DataFrame, most_passes: int = MOST_PASSES) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as planned, with their columns.

    Whether a row is taken follows from its own key and its source's budget, so texts
    are not shuffled.
    """
    budgets = source_budgets(_sized(docs), most_passes)
    return (_with_times(_with_key(docs), budgets, most_passes).where("__times > 0")
            .withColumn("__pass", F.explode(F.sequence(F.lit(1), F.col("__times"))))
            .select(*docs.columns))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixing plan of all documents, with source weights 1, 2, 3 and at most 3 passes."""
    return plan_mix(read_table(spark, data_dir, "documents"))
