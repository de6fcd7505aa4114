"""Mixing sources to target weights by Pareto order sampling.

A source whose target is ``m`` times its size gives ``floor(m)`` whole copies of every
document and, for the rest, a sample of fixed size: a document's inclusion probability is
in proportion to its words, documents are ranked by random odds divided by inclusion odds,
and the lowest ranks are taken until the words are reached.
Only built-in DataFrame functions run here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.common import WORD_PATTERN, settled

#: Ranks are first summed in this many slices per source, so that only one slice has to be sorted.
RANK_SLICES = 65536
#: Sources up to which their plan, some 100 bytes each, is broadcast, so that no text is shuffled for it.
BROADCAST_SOURCES = 100_000


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most_copies: int = 3) -> DataFrame:
    """Add ``target`` to ``(source, source_size)``, one row per source.

    Sources in code-point order, null last, weigh ``weights``, repeating, and share the
    sum of all sizes. No target exceeds ``most_copies`` times its source; what a capped
    source cannot take goes to the others by weight, until none is above. With sources in
    order of cap to weight, that is one pass of running sums. The windows here see one row
    per source, never documents.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    caps = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most_copies))
    everything = Window.partitionBy()
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    left_words = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    left_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    filled = caps.withColumns({"place": F.row_number().over(by_ratio), "level": left_words / left_weight})
    is_open = F.col("cap") > F.col("level") * F.col("weight")
    first_open = F.min(F.when(is_open, F.struct("place", "level"))).over(everything)
    return filled.withColumn("open_level", first_open["level"]).select(
        *sizes.columns,
        F.least("cap", F.coalesce(F.col("open_level") * F.col("weight"), F.col("cap"))).alias("target"))


def with_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 17) -> DataFrame:
    """Add ``mix_size``, the number of words (null text: 0), and ``mix_u``, a number between 0
    and 1 derived from seed, id and text, so that reruns agree."""
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), 11)
    return docs.withColumns({
        "mix_size": F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast("long"),
        "mix_u": (drawn.cast("double") + 0.5) / F.lit(2.0 ** 53)})


def _ranked(sized: DataFrame, plan: DataFrame, source_col: str) -> DataFrame:
    """Rows with their source's plan, and their Pareto rank scaled into 0..1. Inclusion probabilities grow with a row's words such that
    the words expected are those wanted; what would exceed certainty is as good as certain. Rows without words come last."""
    likely = F.least(F.col("mix_share") * F.col("mix_size") * F.col("mix_scale"), F.lit(0.999999))
    plan = F.broadcast(plan) if plan.count() <= BROADCAST_SOURCES else plan
    odds = F.col("mix_u") / (1 - F.col("mix_u")) * (1 - likely) / F.when(likely > 0, likely)
    return sized.join(plan, F.col(source_col).eqNullSafe(F.col("mix_source"))).withColumn(
        "mix_rank", F.coalesce(odds / (1 + odds), F.lit(1.0))).withColumn(
        "mix_slice", F.floor(F.col("mix_rank") * RANK_SLICES))


def sampling_plan(sized: DataFrame, source_col: str = "source", weights: Sequence[float] = (1, 2, 3),
                  most_copies: int = 3) -> DataFrame:
    """One row per source: its target, the whole copies that it gives (``mix_whole``), the
    share of the words that one copy more is to give (``mix_share``), what a word adds to a document's inclusion
    probability as a multiple of that share (``mix_scale``), and where its ranking is cut.

    Words are summed per slice of the ranking first, combined inside each task; only the slice
    in which a source reaches its target is sorted, so a source that holds a third of the corpus
    is never sorted whole. The cut is the place where the words taken come nearest to the target.
    """
    slim = sized.select(F.col(source_col).alias("from_source"), "mix_size", "mix_u")
    totals = slim.groupBy(F.col("from_source").alias("source")).agg(
        F.sum("mix_size").alias("source_size"), F.sum(F.col("mix_size").cast("double") * F.col("mix_size")).alias("squares"))
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    plan = settled(source_targets(totals, weights, most_copies).withColumn("whole", F.floor(copies + 1e-9)).select(
        F.col("source").alias("mix_source"), F.col("source_size").alias("mix_source_size"),
        F.col("target").alias("mix_target"), F.col("whole").alias("mix_whole"),
        F.greatest(copies - F.col("whole"), F.lit(0.0)).alias("mix_share"),
        F.when(F.col("squares") > 0, F.col("source_size") / F.col("squares")).otherwise(F.lit(0.0)).alias("mix_scale")))
    wanted = F.col("mix_target") - F.col("mix_whole") * F.col("mix_source_size")
    ranked = _ranked(slim, plan, "from_source").where("mix_share > 0").withColumn("wanted", wanted)
    slices = ranked.groupBy("mix_source", "mix_slice").agg(F.sum("mix_size").alias("words"), F.first("wanted").alias("wanted"))
    up_to = Window.partitionBy("mix_source").orderBy("mix_slice")
    edges = slices.withColumn("before", F.sum("words").over(up_to) - F.col("words")).where(
        "before < wanted and before + words >= wanted").select(
        F.col("mix_source").alias("edge_source"), F.col("mix_slice").alias("edge_slice"), "before")
    inside = ranked.join(edges, F.col("mix_source").eqNullSafe(F.col("edge_source"))
                         & (F.col("mix_slice") == F.col("edge_slice")))
    taken = F.sum("mix_size").over(Window.partitionBy("edge_source").orderBy("mix_rank"))
    places = inside.select("edge_source", "edge_slice", "mix_rank", F.abs(F.col("before") + taken - F.col("wanted")).alias("off"))
    none = inside.select("edge_source", "edge_slice", F.lit(-1.0).alias("mix_rank"), F.abs(F.col("before") - F.col("wanted")).alias("off"))
    cuts = places.union(none).groupBy("edge_source", "edge_slice").agg(
        F.min(F.struct("off", "mix_rank"))["mix_rank"].alias("cut_rank"))
    return settled(plan.join(cuts, F.col("mix_source").eqNullSafe(F.col("edge_source")), "left").drop("edge_source"))


def mix_sources(sized: DataFrame, plan: DataFrame, source_col: str = "source") -> DataFrame:
    """Add ``mix_copies``, how often the mix takes each row, and its source's ``mix_source_size``
    and ``mix_target``, to rows from :func:`with_sizes` under a plan from :func:`sampling_plan`.

    A null source is a source of its own. Rows that repeat id and text share their fate. A
    source without words has target 0 and gives nothing. An empty table gives an empty result.
    """
    extra = (F.col("mix_slice") < F.col("edge_slice")) | (
        (F.col("mix_slice") == F.col("edge_slice")) & (F.col("mix_rank") <= F.col("cut_rank")))
    return _ranked(sized, plan, source_col).withColumn(
        "mix_copies", F.col("mix_whole") + F.coalesce(extra, F.lit(False)).cast("long")).drop(
        "mix_source", "mix_whole", "mix_share", "mix_scale", "mix_rank", "mix_slice", "edge_slice", "cut_rank", "mix_u")


def mixed_rows(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as its copies say, which may be never. Nulls, repeats and an empty table count as
    in :func:`mix_sources`; all columns are kept, whatever their names."""
    sized = with_sizes(docs.select(F.struct("*").alias("row"), "doc_id", "text", "source"))
    plan = sampling_plan(settled(sized.select("source", "mix_size", "mix_u")))
    copies = mix_sources(sized, plan).where("mix_copies > 0")
    return copies.withColumn("mix_copy", F.explode(F.expr("sequence(1, mix_copies)"))).select("row.*")


def mix_sources_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each of the ``documents`` a mix with weights 1, 2, 3 takes."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    sized = settled(with_sizes(docs).select("doc_id", "source", "mix_size", "mix_u"))
    return mix_sources(sized, sampling_plan(sized)).select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"), (F.col("mix_copies") * F.col("mix_size")).alias("taken"))
