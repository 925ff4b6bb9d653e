"""Mixes the documents of several sources in given proportions, by weighted fair queueing.

Every source is a queue of its documents in random order. A document's virtual finish time is the number of
words its source has sent by then, divided by the source's target. The mix is the documents of all queues by
finish time, cut where the budget is used up. Targets add up to the budget, so that is at time 1, when each
source has sent just its target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of one source in one bucket of its queue, about.
BUCKET_ROWS = 50_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...], budget: float, max_repeats: int) -> DataFrame:
    """source, source_size and target for each source of (source, size) rows.

    Sources in code point order, null last, take the weights in turn. They share budget times all sizes by
    weight; what a source could only fill with more than max_repeats rounds is shared among the others.
    """
    every = Window.partitionBy(F.lit(0))
    rising = every.orderBy("level", "place").rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("place") % len(weights) + 1).cast("int"))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("place", F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1)
               .withColumn("weight", weight).withColumn("most", F.col("source_size") * float(max_repeats))
               .withColumn("level", F.col("most") / F.col("weight")))
    # Sources that fill up at a lower level than the common one are full; the others share the rest.
    rest = budget * F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(rising), F.lit(0.0))
    shared = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(rising), F.lit(0.0))
    return (sources.withColumn("common", rest / shared)
            .withColumn("common", F.max(F.when(F.col("common") <= F.col("level"), F.col("common"))).over(every))
            .select("source", "source_size",
                    F.least("most", F.coalesce(F.col("common") * F.col("weight"), F.col("most"))).alias("target")))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), budget: float = 1.5, max_repeats: int = 2,
                seed: int = 1, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """How much of each document the mix takes: doc_id, source, size, source_size, target, finish and taken.

    Sizes are words; a null text has none. `finish` is the virtual finish time of the document's first round
    (null if its source has no target). A document is taken up to max_repeats times; the one at the cut is taken
    up to the cut, so each source's `taken` differs from its target by less than a word per round. A null source is
    a source of its own. The order depends on ids and the seed alone, so reruns agree; an empty table gives an
    empty result. Repeated ids are queued as separate documents.
    """
    sizes = documents.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(source_column).alias("source"),
        F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sizes = sizes.withColumn("turn", F.xxhash64("doc_id", F.lit(seed))).checkpoint()
    buckets = max(1, sizes.count() // BUCKET_ROWS)
    sizes = sizes.withColumn("bucket", F.floor((F.col("turn") / 2.0 ** 64 + 0.5) * buckets).cast("int"))

    queue = Window.partitionBy("of").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sizes.groupBy(F.col("source").alias("of"), "bucket").agg(F.sum("size").alias("in_bucket"))
              .withColumn("sent", F.coalesce(F.sum("in_bucket").over(queue), F.lit(0))))
    targets = source_targets(sizes, weights, budget, max_repeats).withColumnRenamed("source", "source_of")
    plan = (starts.join(targets, F.col("of").eqNullSafe(F.col("source_of")))
            .select("of", F.col("bucket").alias("bucket_of"), "sent", "source_size", "target"))
    own = Window.partitionBy("source", "bucket").orderBy("turn", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    queued = (sizes.withColumn("behind", F.sum("size").over(own))
              .join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("bucket_of")))
              .withColumn("behind", F.col("behind") + F.col("sent")))
    taken = sum(F.greatest(F.lit(0), F.least(F.col("size"), F.floor(
        F.col("target") - F.col("source_size") * k - F.col("behind") + F.col("size")))) for k in range(max_repeats))
    return queued.select("doc_id", "source", "size", "source_size", "target",
                         F.try_divide(F.col("behind").cast("double"), "target").alias("finish"),
                         taken.cast("long").alias("taken"))


def mixed_copies(documents: DataFrame, mix: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents of a mix in its order, each as often as it is taken.

    A document that the cut divides is left whole if over half of it comes before the cut, else left out.
    Ids must be distinct.
    """
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    lap = F.coalesce(F.try_divide(F.col("source_size").cast("double"), "target"), F.lit(0.0))
    chosen = (mix.where("size > 0").select(F.col("doc_id").alias("chosen"), copies.alias("copies"), lap.alias("lap"), "finish")
              .where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
              .select("chosen", (F.col("finish") + F.col("copy") * F.col("lap")).alias("at")))
    return (documents.join(chosen, documents[id_column] == F.col("chosen")).orderBy("at", "chosen")
            .select(*[documents[c] for c in documents.columns]))
