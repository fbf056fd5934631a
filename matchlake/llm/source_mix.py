"""Mixing sources to target weights with a low-discrepancy schedule.

Every source gets a target number of words. A schedule of equal slots decides
which source speaks when: the golden-ratio sequence spreads its points so evenly
over 0 to 1 that, sent through the sources' cumulative shares, any stretch of
the schedule holds each source in nearly its share. The documents of a source
stand in a fixed shuffled order and start over after the last. This stream of
words is cut into equal blocks, and each turn of the source reads the next one.
Blocks are sized by the turns a source can expect, with some turns to spare, so
each source reaches its target however small it is beside the others.

All of it is DataFrame work. Running word counts are taken in two steps, within
hashed buckets and over the buckets' sums, so no source is ordered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from matchlake.functions.lineage import cut_lineage
from matchlake.sources.tables import read_table

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
#: Slots of the schedule, and the fewest for each source if there are many sources.
SLOTS, SOURCE_SLOTS = 1 << 17, 128
#: Share of its expected turns in which a source reaches its target; the sequence gives it a few more or less.
NEEDED_TURNS = 0.875
_BUCKETS, _BINS = 4096, 1024
_GOLDEN = 0.6180339887498949
_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words for each ``source`` of ``sizes`` (``source``, ``size``), NULL being a source too.

    Sources in code point order, NULL last, weigh 3, 1, 2 and so on, and share
    1.5 times all words by weight. None gets over twice its words: what is cut
    off goes to the others by weight. Sources that fill up do so in order of
    words per weight, so running sums in that order settle all of them at once.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    number = F.row_number().over(by_name)
    sources = totals.select(
        "*", number.alias("source_no"),
        F.element_at(F.array(*map(F.lit, WEIGHTS)), (number - 1) % len(WEIGHTS) + 1).alias("weight"))
    most = F.col("source_size") * MOST_REPEATS
    filling = W.orderBy(most / F.col("weight"), "source_no")
    before, everything = filling.rowsBetween(W.unboundedPreceding, -1), W.partitionBy()
    left = (F.sum("source_size").over(everything) * TOTAL_SHARE - F.coalesce(F.sum(most).over(before), F.lit(0)))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = (left / weights).alias("level")
    # The first source that does not fill up sets the level; later ones would compute less.
    full = most <= F.col("level") * F.col("weight")
    return sources.select("*", level).withColumn(
        "level", F.max(F.when(~full, F.col("level"))).over(everything)).select(
        "source", "source_no", "source_size",
        F.least(most.cast("double"), F.coalesce(F.col("level") * F.col("weight"), most)).alias("target"))


def _shares(targets: DataFrame) -> DataFrame:
    """``targets`` with ``share``, the part of the schedule that a source can expect.

    Half of the slots go to the sources by target and half in equal numbers, so a small source has turns too.
    """
    everything = W.partitionBy()
    return targets.where("target > 0").select("*", (
        F.col("target") / F.sum("target").over(everything) / 2 + 0.5 / F.count(F.lit(1)).over(everything)).alias("share"))


def schedule(spark: SparkSession, shares: DataFrame, slots: int, bins: int = _BINS) -> DataFrame:
    """``slot``, ``source_no`` and ``turn``, the slot's place among its source's slots from 0."""
    shares = shares.select("source_no", F.sum("share").over(W.orderBy("source_no")).alias("high")).withColumn(
        "low", F.coalesce(F.lag("high").over(W.orderBy("source_no")), F.lit(0.0)))
    binned = shares.select("*", F.explode(F.sequence(
        F.floor(F.col("low") * bins), F.floor(F.col("high") * bins))).alias("bin"))
    point = (F.col("id") + 0.5) * _GOLDEN % 1
    points = spark.range(slots).select(F.col("id").alias("slot"), point.alias("point"),
                                       F.floor(point * bins).alias("bin"))
    return points.join(binned, "bin").where("point >= low AND point < high").select(
        "slot", "source_no", (F.row_number().over(W.partitionBy("source_no").orderBy("slot")) - 1).alias("turn"))


def _starts(sized: DataFrame) -> DataFrame:
    """``sized`` with ``start``, the words before a row in its source's shuffled order."""
    order = F.xxhash64("doc_id", F.lit("mix"))
    sized = sized.select("*", order.alias("_order"), F.pmod(order, F.lit(_BUCKETS)).alias("_bucket"))
    sums = sized.groupBy("source_no", "_bucket").agg(F.sum("size").alias("_sum"))
    sums = sums.select("source_no", "_bucket", (F.sum("_sum").over(
        W.partitionBy("source_no").orderBy("_bucket")) - F.col("_sum")).alias("_before"))
    inside = W.partitionBy("source_no", "_bucket").orderBy("_order", "doc_id", "size").rowsBetween(
        W.unboundedPreceding, -1)
    within = sized.withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    return within.join(sums, ["source_no", "_bucket"]).withColumn(
        "start", F.col("_before") + F.col("_inside")).drop("_order", "_bucket", "_before", "_inside")


def _readings(docs: DataFrame, slots: int) -> DataFrame:
    """``mix_sources`` with ``slots``, the slot in which each reading of a row begins, in place of ``slot``."""
    spark = docs.sparkSession
    sizes = cut_lineage(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("size")))
    targets = cut_lineage(source_targets(sizes))
    sources = targets.count()
    slots, shares = max(slots, SOURCE_SLOTS * sources), _shares(targets)
    turns = schedule(spark, shares, slots, max(_BINS, sources))
    blocks = shares.select("source_no", (F.ceil("target") / (F.col("share") * slots * NEEDED_TURNS)).alias("block"))
    sized = sizes.withColumnRenamed("source", "_source").join(
        targets.join(blocks, "source_no", "left"), F.col("_source").eqNullSafe(F.col("source"))).drop("_source", "source")

    # Each reading of a row is a stretch of its source's stream, which ends at the target.
    row = ["source_no", "start", "doc_id", "size", "source_size", "target"]
    begin = F.col("start") + F.col("reading") * F.col("source_size")
    stretches = _starts(sized.where("size > 0")).select(
        *row, "block", F.explode(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1))).alias("reading")).select(
        *row, "block", "reading", begin.alias("begin"), F.least(begin + F.col("size"), F.ceil("target")).alias("end"))
    in_blocks = stretches.select("*", F.explode_outer(F.when(F.col("begin") < F.col("end"), F.sequence(
        F.floor(F.col("begin") / F.col("block")), F.floor(F.col("end") / F.col("block")) + 1))).alias("turn"))
    words = F.least("end", F.floor((F.col("turn") + 1) * F.col("block"))) - F.greatest(
        "begin", F.floor(F.col("turn") * F.col("block")))
    read = F.col("slot").isNotNull() & (words > 0)
    first = [F.min(F.when(read & (F.col("reading") == i), F.col("slot"))) for i in range(MOST_REPEATS)]
    return in_blocks.join(turns, ["source_no", "turn"], "left").groupBy(*row).agg(
        F.coalesce(F.sum(F.when(read, words)), F.lit(0)).alias("taken"), F.array_compact(F.array(*first)).alias("slots")).select(
        *row[2:], "taken", "slots").union(
        sized.where("size = 0").select(*row[2:], F.lit(0).cast("long"), F.array().cast("array<long>")))


def mix_sources(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """How many words of each row of ``docs`` the mix takes, repeats counted, and when it first does.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored. Returns ``doc_id``, ``size`` (words in the text), ``source_size``
    and ``target`` of its source, ``taken``, at most twice the size, and
    ``slot``, the place in the schedule where the row is first read, NULL if it
    isn't. ``taken`` adds up what the row shares with the blocks of its source's
    turns; together they take the target, rounded up. NULL and blank texts have
    size 0 and take part with nothing. Rows that repeat an id count separately,
    and an empty table gives no rows. The result depends on the rows alone, not
    their order.
    """
    return _readings(docs, slots).withColumn("slots", F.try_element_at("slots", F.lit(1))).withColumnRenamed("slots", "slot")


def repeat_documents(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``docs`` in the order of the schedule, each row as often as it is wholly or partly read, none if it isn't.

    Columns stay as they are. Rows that share an id are repeated like the one of them read most often.
    """
    first = [F.min(F.get("slots", F.lit(i))) for i in range(MOST_REPEATS)]
    per_id = _readings(docs, slots).groupBy(F.col("doc_id").alias("_mixed_id")).agg(
        F.array_compact(F.array(*first)).alias("_slots")).where(F.size("_slots") > 0)
    joined = docs.join(per_id, docs.doc_id.eqNullSafe(per_id._mixed_id))
    return joined.select(*[docs[c] for c in docs.columns], F.explode("_slots").alias("_slot")).orderBy(
        "_slot", docs.doc_id).drop("_slot")


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words taken from every row of ``documents``."""
    return mix_sources(read_table(spark, sf_dir, "documents"))
