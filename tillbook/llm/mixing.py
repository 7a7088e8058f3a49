"""Mixing sources to target weights.

Every row gets a hash-random key. Keys are cut into ranges; a window inside each range and one
over the ranges' totals give the running word count of a source without sorting it in one
task. A source is cut where its running count reaches its budget, and is repeated for as many
epochs as the budget needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.storage import written


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_epochs: int) -> DataFrame:
    """Words each source gives: columns ``source_key``, ``source_size``, ``target``.

    ``sizes`` holds ``source_key``, ``source`` and ``source_size``, one row per source. Sources
    in order of their name (by code point, null last) take ``weights`` in turn. All words are
    shared by weight, but no source gives more than ``max_epochs`` times its own; what it cannot
    give is shared again among the others. With the sources sorted by the share per weight that
    each can bear, filling them one after another raises the level of the rest until the next
    source can bear it; that highest level is the fair share per weight. The windows without
    partitions sort one row per source, not per document.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("bearable", "source_key")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1))
    levels = (
        sizes.withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * float(max_epochs))
        .withColumn("bearable", F.col("limit") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("level", (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
        .withColumn("fair", F.max("level").over(everything))
    )
    target = F.least(F.col("limit"), F.col("fair") * F.col("weight"))
    return levels.select("source_key", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    max_epochs: int = 3,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per row of ``docs``: id, ``size``, ``source_size``, ``target``, ``taken``.

    ``size`` counts words between ASCII white space (null text: 0). ``taken`` is the number of
    words the mix takes from the row: its size once for each full epoch of its source, and once
    more, or in part at the exact cut, if it lies before the cut in the last epoch. The random
    order depends only on ``seed`` and the id, so reruns agree. A null source is a source of its
    own. Rows repeating an id are separate rows. Empty tables give an empty result.
    """
    rows = written(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit("-")).alias("source_key"),
            F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
            F.xxhash64(F.lit(seed), F.col(id_col)).alias("key"),
        ),
        "mix-sizes",
    )
    sources = rows.groupBy("source_key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, max_epochs)
    # As many key ranges as rows in each: neither a range nor the list of ranges outgrows a task.
    ranges = max(1, round(rows.count() ** 0.5))
    ranged = rows.withColumn("range", F.floor((F.col("key") / 2.0**64 + 0.5) * ranges))
    earlier = Window.partitionBy("source_key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy("source_key", "range")
        .agg(F.sum("size").alias("range_size"))
        .withColumn("range_start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
        .join(targets, "source_key")
    )
    within = Window.partitionBy("source_key", "range").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    last = F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")
    return (
        ranged.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(starts, ["source_key", "range"])
        .withColumn("epochs", epochs)
        .withColumn("in_last", F.greatest(F.lit(0), F.least(F.col("size"), last - F.col("range_start") - F.col("before"))))
        .select(
            F.col("id").alias(id_col),
            "size",
            "source_size",
            "target",
            (F.col("epochs") * F.col("size") + F.col("in_last")).cast("long").alias("taken"),
        )
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, whole.

    The one document a source is cut in is taken whole if the mix takes at least half of it.
    Documents without words are left out. Rows repeating an id are taken equally often.
    """
    taken = mix_sources(docs, id_col=id_col, **options)
    copies = taken.select(
        F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("__id"),
        F.round(F.col("taken") / F.greatest(F.col("size"), F.lit(1))).cast("int").alias("__copies"),
    ).dropDuplicates(["__id"])
    return (
        docs.withColumn("__id", F.coalesce(F.col(id_col).cast("string"), F.lit("")))
        .join(copies.filter("__copies > 0"), "__id")
        .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
        .select(*docs.columns)
    )
