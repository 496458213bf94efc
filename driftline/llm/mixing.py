"""Mixing sources to target weights with DataFrame operations only.

Every document gets a hash-random key.  Within a source, documents are ordered by that key, word
counts are summed along the order, and the sum is cut where it reaches the source's budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftline.llm.storage import stored

#: Documents in one range of keys; only the range that holds the cut is ordered row by row.
RANGE_ROWS = 256


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _key(source: Column) -> Column:
    """The source as a join key: null becomes a key of its own."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def _range(order: Column, ranges: Column) -> Column:
    return F.least(F.floor((order / F.lit(2.0**64) + 0.5) * ranges), ranges - 1)


def source_targets(sizes: DataFrame, weights: Sequence[float], most_epochs: float) -> DataFrame:
    """Add ``target`` to one row per source (``source, key, source_size``).

    Sources in code point order, null last, take the weights in turn and share the total size by
    them.  A target stops at ``most_epochs`` times its source; what it leaves goes to the others.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    weighed = stored(sizes.withColumn("weight", weight), "sources")
    most = F.col("source_size") * F.lit(float(most_epochs))
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        above = (F.col("weight") * F.lit(level)) > most
        row = weighed.agg(F.count(F.when(above, 1)).alias("n"), F.sum(F.when(above, most).otherwise(0.0)).alias("held"), F.sum(F.when(~above, F.col("weight"))).alias("w")).first()
        if row.n == full or not row.w:
            return weighed.withColumn("target", F.least(F.col("weight") * F.lit(level), most))
        full, level = row.n, (total - row.held) / row.w


def mixed(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text",
          weights: Sequence[float] = (5, 2, 1), most_epochs: float = 3) -> DataFrame:
    """``docs`` with ``mix_source_size, mix_target, mix_copies``: how often the mix takes each row.

    A source smaller than its target is repeated in whole epochs; the rest comes from the start of
    its random order.  The document on which the budget ends is taken if over half of it fits, so a
    source misses its target by half a document at most.  Texts without words are taken as often as
    their place in the order says.  Rows alike in id and text share a key and are taken alike.  The
    order depends on ids and texts only, so reruns agree.  All columns of ``docs`` pass through.
    """
    order = F.xxhash64(F.col(id_column), F.col(text_column))
    rows = stored(docs.select(F.col(source_column).alias("source"), _key(F.col(source_column)).alias("key"), order.alias("order"), word_count(F.col(text_column)).alias("size")), "sizes")
    sizes = rows.groupBy("source", "key").agg(F.sum("size").alias("source_size"), F.ceil(F.count("size") / RANGE_ROWS).alias("ranges"))
    targets = source_targets(sizes, weights, most_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))

    placed = rows.drop("source").join(plan.select("key", "ranges", "rest"), "key").withColumn("range", _range(F.col("order"), F.col("ranges")))
    sums = placed.groupBy("key", "range").agg(F.sum("size").alias("sum"), F.first("rest").alias("rest"))
    upto = F.sum("sum").over(Window.partitionBy("key").orderBy("range")) - F.col("sum")
    cut = sums.withColumn("start", upto).where("start <= rest and rest < start + sum").select("key", "range", "start")
    keys = placed.join(cut, ["key", "range"]).groupBy("key", "range", "start", "rest", "order").agg(F.sum("size").alias("size"))
    before = F.sum("size").over(Window.partitionBy("key", "range").orderBy("order")) - F.col("size")
    last = keys.withColumn("middle", F.col("start") + before + F.col("size") / 2).groupBy("key", F.col("range").alias("cut_range")).agg(
        F.max(F.when(F.col("middle") <= F.col("rest"), F.col("order"))).alias("cut_order")
    )
    plan = stored(plan.join(last, "key", "left").select(
        F.col("key").alias("_mix_key"), F.col("source_size").alias("mix_source_size"), F.col("target").alias("mix_target"),
        F.struct("epochs", "ranges", "cut_range", "cut_order").alias("_mix_plan")), "plan")

    at = _range(order, F.col("_mix_plan.ranges"))
    extra = (at < F.col("_mix_plan.cut_range")) | ((at == F.col("_mix_plan.cut_range")) & (order <= F.col("_mix_plan.cut_order")))
    docs = docs.drop("mix_source_size", "mix_target", "mix_copies")
    return docs.withColumn("_mix_key", _key(F.col(source_column))).join(plan, "_mix_key").withColumn(
        "mix_copies", (F.col("_mix_plan.epochs") + F.when(extra, 1).otherwise(0)).cast("long")
    ).drop("_mix_key", "_mix_plan")
