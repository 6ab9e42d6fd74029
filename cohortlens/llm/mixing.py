"""Mixing sources to target weights by a low-discrepancy schedule.

Each source's documents are put in a shuffled order and cut into blocks of
equally many words.  The mix is a row of slots, one per block: slot ``i`` takes
the golden-ratio point ``i * PHI mod 1``, and the source whose stretch of the
cumulative weights holds that point fills the slot with its next block.  Every
stretch of the mix so comes close to the weights.  A source that has used up
its blocks starts over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from cohortlens.llm.common import read_table, stored

#: Weights of the sources in code point order, repeated as needed.
WEIGHTS = (5.0, 2.0, 1.0)
#: Words in the mix, as a share of all words.
MIX_SHARE = 1.5
#: A source is used at most this many times.
MAX_EPOCHS = 2
BLOCK_WORDS = 256
GOLDEN = 0.6180339887498949
#: Slots, and documents, whose running sums are taken in one task.
RUN_ROWS = 2_000
#: Parts of the cumulative weights in which points look for their source.
CELLS = 4_096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than the space and 0x09-0x0D."""
    single = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\x20\x09-\x0D]+", "w")
    return F.length(F.translate(single, " \t\n\x0b\x0c\r", "")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = MIX_SHARE,
                   epochs: int = MAX_EPOCHS) -> DataFrame:
    """Words that the mix should take of each source.

    ``sizes`` has ``source`` and ``source_size``, one row per source.  The
    words are dealt out by weight; what is over ``epochs`` times a source's
    size goes to the other sources by weight.  All sources whose size is small
    against their weight are full.  In that order, the words left for each unit of
    weight grow as long as the sources before are rightly full and shrink
    after, so their largest value is the level that holds.  Adds ``source_no`` and ``target``.
    """
    place = Window.orderBy(F.col("source").asc_nulls_last())
    numbered = sizes.withColumn("source_no", F.row_number().over(place) - 1).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int")))
    full_first = Window.orderBy(F.col("source_size") / F.col("weight"), "source_no")
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    limit = epochs * F.col("source_size")
    # What is left to deal, per unit of weight, if all sources before this one are full.
    rate = (share * F.sum("source_size").over(whole) - F.coalesce(F.sum(limit).over(before), F.lit(0))) / (
        F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return numbered.withColumn("rate", rate).withColumn("level", F.max("rate").over(whole)).select(
        "source", "source_no", "source_size",
        F.least(limit.cast("double"), F.col("level") * F.col("weight")).alias("target"))


def _running_sum(df: DataFrame, order: list, value: str) -> DataFrame:
    """Add ``place``, the row's number within its source's ``run``, and
    ``before``, the sum of ``value`` over the source's earlier rows.  Rows of
    one run are summed in one task, then the runs' totals."""
    totals = df.groupBy("source_no", "run").agg(F.sum(value).alias("total"))
    earlier = Window.partitionBy("source_no").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("source_no", "run", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("runs_before"))
    within = Window.partitionBy("source_no", "run").orderBy(*order)
    in_run = F.coalesce(F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (df.withColumn("place", F.row_number().over(within)).withColumn("before", in_run)
            .join(totals, ["source_no", "run"])
            .withColumn("before", F.col("before") + F.col("runs_before")).drop("runs_before"))


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The slots of the mix: ``slot``, ``source_no``, ``block`` and ``words``,
    those taken of the block (fewer only in a source's last slot)."""
    spark = targets.sparkSession
    blocks = F.ceil(F.col("source_size") / block_words)
    # Words before slot k of a source: whole rounds, then whole blocks.
    full = F.floor(F.floor("target") / F.col("source_size"))
    wanted = (full * blocks + F.ceil((F.floor("target") - full * F.col("source_size")) / block_words)).cast("long")
    need = targets.where("target >= 1").withColumn("blocks", blocks).withColumn("wanted", wanted)
    high = F.sum("wanted").over(Window.orderBy("source_no"))
    need = need.withColumn("high", high).withColumn("low", F.col("high") - F.col("wanted"))
    total = need.agg(F.max("high")).first()[0] or 0
    points = spark.range(total).select(
        F.col("id").alias("slot"), (F.pmod((F.col("id") + 1) * F.lit(GOLDEN), F.lit(1.0)) * total).alias("point"))
    # Points and sources meet in cells of equal width.
    width = total // CELLS + 1
    stretches = need.select("source_no", "low", "high", F.explode(
        F.expr(f"sequence(low div {width}, (high - 1) div {width})")).alias("cell"))
    dealt = points.withColumn("cell", F.floor(F.col("point") / width)).join(stretches, "cell").where(
        (F.col("point") >= F.col("low")) & (F.col("point") < F.col("high"))).select(
        "source_no", "slot", F.floor(F.col("slot") / RUN_ROWS).alias("run"), F.lit(1).alias("one"))
    ranked = _running_sum(dealt, ["slot"], "one").select("source_no", "slot", F.col("before").alias("rank"))
    # The points miss a source's number of slots by a few: those come last.
    got = dealt.groupBy("source_no").agg(F.count("*").alias("got"))
    missing = (need.join(got, "source_no", "left").withColumn("got", F.coalesce("got", F.lit(0))).where("got < wanted")
               .select("source_no", F.explode(F.expr("sequence(got, wanted - 1)")).alias("rank"))
               .select("source_no", (F.lit(total) + F.col("rank")).alias("slot"), "rank"))
    epoch = F.floor(F.col("rank") / F.col("blocks"))
    start = epoch * F.col("source_size") + F.col("block") * block_words
    return (ranked.unionByName(missing).join(need, "source_no").where("rank < wanted")
            .withColumn("block", F.col("rank") % F.col("blocks"))
            .withColumn("words", F.least(F.lit(block_words), F.floor("target") - start,
                                         F.col("source_size") - F.col("block") * block_words))
            .select("slot", "source_no", "block", "words"))


def mix_sources(docs: DataFrame, weights: tuple = WEIGHTS, share: float = MIX_SHARE, epochs: int = MAX_EPOCHS,
                block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """Mix documents so that each source's words come to its target.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are
    ignored.  Returns one row per row: ``doc_id``, ``size`` (its words; null
    text: 0), ``source_size``, ``target`` (its source's) and ``taken``, the
    words that the mix takes of it, repeats counted.  A null source is a
    source.  Repeated rows are documents of their own.  Reruns with one seed
    agree.  An empty table gives an empty result.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "word_counts")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    targets = stored(source_targets(sizes.select("source", "source_size"), weights, share, epochs), "targets")
    slots = schedule(targets, block_words)

    most = sizes.agg(F.max("documents")).first()[0] or 0
    runs = most // RUN_ROWS + 1
    line = (sized.join(F.broadcast(targets) if targets.count() <= 10_000 else targets,
                       sized["source"].eqNullSafe(targets["source"]))
            .select("doc_id", "source_no", "size", "source_size", "target",
                    F.xxhash64("doc_id", F.lit(seed)).alias("shuffle"))
            .withColumn("run", F.pmod("shuffle", F.lit(runs))))
    line = _running_sum(line, ["shuffle", "doc_id", "size"], "size")
    row = ["source_no", "run", "place"]
    pieces = line.where("size > 0").select(
        *row, "size", "before",
        F.explode(F.expr(f"sequence(before div {block_words}, (before + size - 1) div {block_words})")).alias("block"))
    used = slots.groupBy("source_no", "block").agg(F.collect_list("words").alias("cuts"))
    start = F.greatest(F.col("before") - F.col("block") * block_words, F.lit(0))
    end = F.least(F.col("before") + F.col("size") - F.col("block") * block_words, F.lit(block_words))
    taken = (pieces.join(used, ["source_no", "block"])
             .withColumn("start", start).withColumn("end", end)
             .withColumn("words", F.expr("aggregate(cuts, 0L, (a, c) -> a + greatest(least(`end`, c) - start, 0))"))
             .groupBy(*row).agg(F.sum("words").alias("taken")))
    return line.join(taken, row, "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of every document in a mix of all sources."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
