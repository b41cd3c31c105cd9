"""Mixing sources to target weights by capped water-filling.

Every source has a weight and may be used at most a given number of times over.  The whole
mix is as large as the corpus.  Sources whose share by weight exceeds their cap are held
at the cap and the excess goes to the others by weight, until none is above.  A source
then takes every document a whole number of times, and some of them once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.session import materialize
from creditlens.sources.tables import read_table

WORD = "[^\\x20\\x09-\\x0D]+"

#: Slices of the documents of a source, so that a hot source is summed by many tasks.
SLICE_BITS = 9

#: A document is long if it holds more than one part in so many of its source's words.
LONGEST = 100


def fill_targets(sizes: dict[str | None, int], weights: dict[str | None, float],
                 most_epochs: float) -> dict[str | None, float]:
    """Target size of each source; the targets add up to the sum of all sizes.

    If even all caps together are below that sum, every source gets its cap.  A source of
    size 0 gets 0.
    """
    left, open_ = float(sum(sizes.values())), {s for s, n in sizes.items() if n}
    targets = {s: 0.0 for s in sizes}
    while open_:
        total = sum(weights[s] for s in open_)
        above = {s for s in open_ if left * weights[s] / total > most_epochs * sizes[s]}
        if not above:
            return targets | {s: left * weights[s] / total for s in open_}
        for s in above:
            targets[s] = most_epochs * sizes[s]
            left -= targets[s]
        open_ -= above
    return targets


def cycle_weights(sources: list[str | None], cycle: tuple[int, ...] = (1, 2, 3)) -> dict[str | None, int]:
    """Give sources in code point order, null last, the weights of `cycle` in turn."""
    ordered = sorted((s for s in sources if s is not None)) + [s for s in sources if s is None]
    return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered)}


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, most_epochs: int = 3,
                seed: int = 17) -> DataFrame:
    """Decide how often each document of (`doc_id`, `source`, `text`) enters the mix.

    Returns doc_id, source, size (words of the text), source_size, target (of its source)
    and copies.  Without `weights`, sources weigh 1, 2, 3 in turn.  The documents of a
    source are lined up in a seeded random order; those in the first part of the line, up to
    the fractional part of the source's epochs, are taken once more than the rest.  Long
    documents are drawn first and the others fill what is left, so that a source's words
    come within a hundredth of its size of the target.  The same seed gives the same mix.  A null source is a source of its own; texts without words
    have size 0.  Only one row per source reaches the driver.
    """
    order = F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"))
    sized = materialize(docs.select(
        F.col("doc_id").cast("long"), F.col("source"), order.alias("order"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.shiftrightunsigned(order, 64 - SLICE_BITS).cast("int").alias("slice")), "sized-documents")
    sizes = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = fill_targets(sizes, weights or cycle_weights(list(sizes)), most_epochs)
    plan = docs.sparkSession.createDataFrame(
        [(s, sizes[s], t, int(t / sizes[s]) if sizes[s] else 0) for s, t in
         ((s, float(t)) for s, t in targets.items())],
        "name string, source_size long, target double, epochs long")
    planned = (sized.join(plan, F.col("source").eqNullSafe(F.col("name")))
               .withColumn("extra", F.col("target") - F.col("epochs") * F.col("source_size"))
               .withColumn("long", F.col("size") * LONGEST > F.col("source_size")))

    # Long documents first: each source has fewer than LONGEST of them.
    line = Window.partitionBy("source").orderBy("order", "doc_id")
    long = (planned.where("long")
            .withColumn("share", F.col("extra") / F.col("source_size") * F.sum("size").over(Window.partitionBy("source")))
            .withColumn("more", F.sum("size").over(line) - F.col("size") / 2 < F.col("share")))
    begun = long.groupBy("name").agg(F.sum(F.when(F.col("more"), F.col("size")).otherwise(0)).alias("begun"))

    rest = planned.where(~F.col("long"))
    earlier = Window.partitionBy("name").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (rest.groupBy("name", "slice").agg(F.sum("size").alias("held"))
              .withColumn("before", F.coalesce(F.sum("held").over(earlier), F.lit(0))).alias("s")
              .join(begun.alias("b"), F.expr("s.name <=> b.name"), "left")
              .select(F.col("s.name").alias("of"), F.col("slice").alias("part"),
                      (F.col("before") + F.coalesce("begun", F.lit(0))).alias("before")))
    line = Window.partitionBy("source", "slice").orderBy("order", "doc_id")
    rest = (rest.join(slices, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("part")))
            .withColumn("more", F.col("before") + F.sum("size").over(line) - F.col("size") / 2 < F.col("extra")))
    result = ("doc_id", "source", "size", "source_size", "target",
              (F.col("epochs") + F.col("more").cast("int")).alias("copies"))
    return long.select(*result).unionByName(rest.select(*result))


def run_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words each document gives to a mix of all documents, sources weighing 1, 2, 3 in turn."""
    return (mix_sources(read_table(spark, root, "documents"))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source"))


def repeat_to_mix(docs: DataFrame) -> DataFrame:
    """The mix itself: every row of `docs` as often as the mix takes it, columns unchanged.

    Rows are told apart by doc_id; rows that share one, or have none, are repeated alike.
    """
    copies = (mix_sources(docs).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("_copies"))
              .withColumnRenamed("doc_id", "_id"))
    return (docs.join(copies, docs["doc_id"].eqNullSafe(F.col("_id")))
            .withColumn("_turn", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(*docs.columns))
