"""Mix sources to target weights: whole epochs, then weighted sampling without replacement.

A source that must give more words than it has repeats completely as often as that fits; the rest
of its budget is filled by Efraimidis-Spirakis sampling. Every document draws an exponential key,
divided by its quality weight; documents are taken by ascending key until their words fill the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.joins import join_spread
from riskframe.operators.ranking import global_order, seeded_uniform
from riskframe.session import cut_lineage
from riskframe.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
CYCLE = (5, 2, 1)


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; null counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0, cycle: tuple[float, ...] = CYCLE) -> DataFrame:
    """Word targets per source from weights that repeat in ``cycle`` over the ordered sources.

    The targets sum up to ``share`` of all words. None is above ``most`` times its source's size;
    what that cuts off is shared among the others by weight until none is above.
    """
    ranked = global_order(sizes, [F.col("source").asc_nulls_last()])
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in cycle]), (F.pmod(F.col("position") - 1, F.lit(len(cycle))) + 1).cast("int"))
    sources = cut_lineage(ranked.select("source", "source_size", weight.alias("weight")))
    words = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    level, full = 0.0, -1
    while True:
        above = F.col("weight") * level >= F.col("source_size") * most
        cut = sources.agg(F.sum(F.when(above, F.col("source_size") * most).otherwise(0)).alias("fixed"),
                          F.sum(F.when(above, 0).otherwise(F.col("weight"))).alias("open"),
                          F.count_if(above).alias("full")).first()
        if cut["full"] == full or not cut["open"]:
            break
        full, level = cut["full"], (words - cut["fixed"]) / cut["open"]
    return sources.withColumn("target", F.least(F.col("weight") * level, F.col("source_size") * most))


def plan_mix(docs: DataFrame, quality: DataFrame | None = None, share: float = 1.5, most: float = 2.0, seed: int = 17,
             ranges: int = 1 << 14) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` has ``doc_id``, ``text`` and ``source``, where null is a source of its own. ``quality`` has a
    positive weight under that name for some or all ``doc_id``; others weigh 1, and of repeated ids the
    largest counts. Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``
    and ``taken``: a multiple of the size, but for one document per source that the budget cuts.
    Empty documents take nothing. The keys are cut into ``ranges`` of equal probability that are
    summed before any rows are sorted, so that no task sees a whole source.
    """
    weight = F.lit(1.0)
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))  # texts never enter a shuffle
    if quality is not None:
        rows = rows.join(quality.groupBy("doc_id").agg(F.max("quality").alias("quality")), "doc_id", "left")
        weight = F.coalesce("quality", F.lit(1.0))
    key = -F.log1p(-seeded_uniform(seed, "doc_id")) / weight
    rows = cut_lineage(rows.select("doc_id", "source", "size", key.alias("key"))
                       .withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * ranges).cast("int")))
    summed = cut_lineage(rows.groupBy("source", "range").agg(F.sum("size").alias("words")))
    targets = source_targets(summed.groupBy("source").agg(F.sum("words").alias("source_size")), share, most)
    ahead = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (summed.withColumn("ahead", F.coalesce(F.sum("words").over(ahead), F.lit(0)))
               .select(F.col("source").alias("_source"), F.col("range").alias("_range"), "ahead"))
    own = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (rows.join(offsets, rows["source"].eqNullSafe(offsets["_source"]) & (rows["range"] == offsets["_range"]))
              .withColumn("before", F.col("ahead") + F.coalesce(F.sum("size").over(own), F.lit(0))))
    placed = join_spread(placed, targets.select("source", "source_size", "target"), ["source"], "doc_id")
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    rest = F.round(F.col("target") - epochs * F.col("source_size")).cast("long")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before")))
    return placed.select("doc_id", "source", "size", "source_size", "target",
                         (epochs * F.col("size") + part).cast("long").alias("taken"))


def mix_documents(docs: DataFrame, quality: DataFrame | None = None, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mix itself: each document as often as it is taken, the one that the budget cuts as a whole."""
    plan = plan_mix(docs, quality, share, most).groupBy("doc_id").agg(F.max("taken").alias("_taken"), F.max("size").alias("_size"))
    copies = F.ceil(F.try_divide("_taken", "_size")).cast("int")
    return (docs.join(plan, "doc_id").filter("_taken > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), copies))).select(docs.columns))


def labelled_quality(spark: SparkSession, data_dir: str, low: float = 0.5) -> DataFrame:
    """``quality`` of the documents labelled as bad: ``low``, where others weigh 1."""
    labels = read_table(spark, data_dir, "labels", ["doc_id", "quality"])
    return labels.filter("quality = 0").select("doc_id", F.lit(low).alias("quality"))


def mixed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from each document so that the sources reach targets weighted 5, 2, 1, in turn."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "source"])
    return plan_mix(docs, labelled_quality(spark, data_dir)).drop("source")
