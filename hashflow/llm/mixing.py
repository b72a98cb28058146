"""Mixing sources to target weights by distributed prefix sums over a random order.

Every document has a random key made from its id. Within a source, documents are
taken in key order until the source's budget of words is spent; a budget above the
source's size repeats the whole source first. Where the budget ends is found from sums
over key ranges, then inside the one range that holds the cut, so no task ever sees a
whole source and no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hashflow.session import stored
from hashflow.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
#: No source is repeated more often than this.
MOST_EPOCHS = 3
#: Documents of one key range, on average; a range is what one task sorts.
RANGE_ROWS = 20_000


def word_count(text: Column) -> Column:
    """Words of a text: runs of anything but blanks and the control characters 9 to 13; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """(source, source_size, target): how many words each source gives to the mix.

    Sources take ``weights`` in turn, in code point order with null last, and share the
    size of the whole corpus. A target stops at MOST_EPOCHS times its source; what is
    over goes to the others by weight. In order of size per weight, a source is at its
    stop exactly if the share left for it reaches that, so one running sum settles all.
    The table has one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    given = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    order = Window.orderBy(F.col("stop") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("stop").over(before), F.lit(0.0)))
             / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    return (sizes.withColumn("weight", given)
            .withColumn("stop", F.col("source_size") * float(MOST_EPOCHS))
            .withColumn("level", level)
            .withColumn("stopped", F.col("stop") / F.col("weight") <= F.col("level"))
            .withColumn("level", F.max(F.when(~F.col("stopped"), F.col("level"))).over(everything))
            .select("source", "source_size",
                    F.when(F.col("stopped"), F.col("stop")).otherwise(F.col("level") * F.col("weight")).alias("target")))


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                weights: Sequence[float] = WEIGHTS, seed: int = 1) -> DataFrame:
    """Each row of ``docs`` as struct ``doc``, with size, source_size, target and repeats.

    ``repeats`` says how often the mix holds the document (0 to MOST_EPOCHS). The words a
    source gives differ from its target by half a document at most. Rows that repeat an
    id within a source are in or out together; a null source is a source of its own, and
    a null or empty text has size 0. The same seed gives the same mix.
    """
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), docs[source].alias("source"),
                       word_count(docs[text]).alias("size"),
                       F.struct(F.xxhash64(F.lit(seed), docs[doc_id]).alias("key"), docs[doc_id].alias("id")).alias("at"))
    light = stored(rows.select("source", "size", "at"), "mix-sizes")
    ranges = 1 << max(0, (light.count() // RANGE_ROWS).bit_length())
    part = F.floor((F.col("at.key") / 2.0**64 + 0.5) * ranges)
    sums = light.groupBy("source", part.alias("part")).agg(F.sum("size").alias("n"))
    targets = stored(source_targets(sums.groupBy("source").agg(F.sum("n").alias("source_size")), weights), "mix-targets")
    budget = (targets.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                                 .otherwise(0).cast("int"))
              .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
              .withColumnRenamed("source", "of"))
    same = F.col("source").eqNullSafe(F.col("of"))
    by_part = Window.partitionBy("source").orderBy("part")
    cut_part = (sums.withColumn("start", F.sum("n").over(by_part) - F.col("n"))
                .join(budget.select("of", "rest"), same).where("start <= rest and rest < start + n")
                .select("of", F.col("part").alias("cut_part"), (F.col("rest") - F.col("start")).alias("left")))
    by_key = Window.partitionBy("source").orderBy("at.key", "at.id").rangeBetween(Window.unboundedPreceding, 0)
    one_key = light.withColumn("part", part).join(cut_part, same & (F.col("part") == F.col("cut_part"))) \
        .groupBy("source", "at", "left").agg(F.sum("size").alias("size"))
    cut = (one_key.withColumn("middle", F.sum("size").over(by_key) - F.col("size") / 2)
           .where("middle <= left").groupBy(F.col("source").alias("of")).agg(F.max("at").alias("last")))
    plan = (budget.join(cut_part.select(F.col("of").alias("of1"), "cut_part"), F.col("of").eqNullSafe(F.col("of1")), "left")
            .join(cut.withColumnRenamed("of", "of2"), F.col("of").eqNullSafe(F.col("of2")), "left")
            .select("of", "source_size", "target", "epochs", "rest", "cut_part", "last"))
    # Without a rest, not even an empty text is taken once more.
    inside = (F.col("rest") > 0) & ((part < F.col("cut_part")) | ((part == F.col("cut_part")) & (F.col("at") <= F.col("last"))))
    return (rows.join(stored(plan, "mix-plan"), same)
            .select("doc", "size", "source_size", "target",
                    (F.col("epochs") + F.coalesce(inside, F.lit(False)).cast("int")).alias("repeats")))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc.doc_id", "size", "source_size", "target",
                                    (F.col("size") * F.col("repeats")).alias("taken"))
