"""Mix text sources to target weights.

Targets come from weights, with a bound on how often a text may repeat.  Which
texts get one copy more than the rest is decided by a threshold on a hash of
the text: a histogram of words by source and hash bucket finds the bucket in
which the budget ends, and only that bucket is refined.  Nothing is sorted, and
a larger budget takes all that a smaller one took.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presswatch.llm.common import stored, word_count

# Hash bits that one histogram resolves, and how many histograms are nested.
BUCKET_BITS, LEVELS = 12, 3


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most_copies: int = 3) -> DataFrame:
    """Words each source should give, so that all of them sum to the words there are.

    ``sizes`` has one row per source: ``source``, ``source_size``.  Sources in
    order of code points, null last, take ``weights`` in turn.  No target exceeds
    ``most_copies`` times its source; what is over is shared among the rest by
    weight.  Adds ``target``.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    # With the sources that fill up first taken off, the words left per unit of weight
    # peak where the first source with room to spare stands.
    level = ((F.sum("source_size").over(Window.partitionBy())
              - F.coalesce(F.sum("most").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)))
    return (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn))
            .withColumn("most", F.col("source_size").cast("double") * most_copies)
            .withColumn("level", level)
            .withColumn("target", F.least("most", F.max("level").over(Window.partitionBy()) * F.col("weight")))
            .select("source", "source_size", "target"))


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most_copies: int = 3) -> DataFrame:
    """How many words of every text a mix takes, repeats counted.

    ``docs`` needs ``doc_id``, ``text`` and ``source``.  Returns one row per row:
    ``doc`` (the row as it came), ``size``, ``source_size``, ``target`` and
    ``taken``.  Texts without words have size 0 and give 0; a source of such texts alone keeps its turn among the weights.  Texts in the last
    hash bucket, usually one, are taken in part to meet the target to a word.
    Rows that repeat share one hash and are treated alike.
    """
    sized = docs.select(F.struct("*").alias("doc"), F.col("source").alias("mix_source"),
                        word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("spot"))
    light = stored(sized.select("mix_source", "size", "spot"))
    sizes = light.groupBy(F.col("mix_source").alias("source")).agg(F.sum("size").alias("source_size"))
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    budgets = stored(source_targets(sizes, weights, most_copies)
                     .withColumn("whole", whole)
                     .withColumn("left", F.least(F.round(F.col("target") - whole * F.col("source_size")).cast("long"),
                                                 F.col("source_size") - 1)))

    edge = budgets.select("source", "left", F.lit(0).cast("long").alias("bucket"))
    for level in range(LEVELS):
        outer, inner = 64 - BUCKET_BITS * level, 64 - BUCKET_BITS * (level + 1)
        inside = light.join(edge, light["mix_source"].eqNullSafe(edge["source"]))
        if level:
            inside = inside.where(F.shiftrightunsigned("spot", outer) == F.col("bucket"))
        cells = (inside.groupBy("source", "left", F.shiftrightunsigned("spot", inner).alias("cell"))
                 .agg(F.sum("size").alias("words")))
        before = F.sum("words").over(Window.partitionBy("source").orderBy("cell")) - F.col("words")
        edge = (cells.withColumn("before", before)
                .where("before <= left and left < before + words")
                .select("source", (F.col("left") - F.col("before")).alias("left"), F.col("cell").alias("bucket"),
                        "words"))
    edge = edge.select(F.col("source").alias("edge_source"), F.col("left").alias("edge_left"), "bucket", "words")
    plan = budgets.join(edge, F.col("source").eqNullSafe(F.col("edge_source")), "left")

    spot = F.shiftrightunsigned("spot", 64 - BUCKET_BITS * LEVELS)
    extra = (F.when(spot < F.col("bucket"), F.col("size"))
             .when(spot == F.col("bucket"), F.floor(F.col("size") * F.col("edge_left") / F.col("words")))
             .otherwise(0))
    return (sized.join(plan, F.col("mix_source").eqNullSafe(F.col("source")), "left")
            .select("doc", "size", "source_size",
                    F.col("target"), (F.col("size") * F.col("whole") + extra).cast("long").alias("taken")))


def mixed_texts(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most_copies: int = 3) -> DataFrame:
    """The mix itself: every row as often as the mix takes its text, to the nearest whole copy."""
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size")).cast("int")).otherwise(0)
    return (mix(docs, weights, most_copies).withColumn("copies", copies)
            .where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
            .select("doc.*"))
