"""Mix sources to target weights that change over the course of training.

Each source has a weight schedule, a line from a start to an end weight over the
training run.  Its integral is the source's share of all words.  The words a source
has to deliver by a moment are the integral up to it; inverting that function gives
the moment at which each of its documents is due.  Documents are ordered by it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.sources.tables import table_path

#: Start and end weights, given to the sources in turn by name; their means are 1, 2 and 3.
SCHEDULES = ((1.5, 0.5), (2.0, 2.0), (2.0, 4.0))

_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Words of a text between blanks (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, schedules: tuple[tuple[float, float], ...], max_repeats: int) -> DataFrame:
    """Words to take from each source, from a table with one row per ``_source`` and its ``source_size``.

    The targets add up to all words.  They follow the schedules' integrals, but none exceeds
    ``max_repeats`` times its source; what is cut off goes to the others by weight.  A schedule
    may start or end at 0; a source that weighs nothing throughout gives nothing.
    """
    turn = Window.orderBy(F.col("_source").asc_nulls_last())
    pair = F.element_at(
        F.array(*[F.struct(F.lit(a).alias("start"), F.lit(b).alias("end")) for a, b in schedules]),
        (F.row_number().over(turn) - 1) % len(schedules) + 1,
    )
    weighted = (
        sizes.withColumn("_pair", pair)
        .select("*", F.col("_pair.start").alias("_start"), F.col("_pair.end").alias("_end"))
        .withColumn("_weight", (F.col("_start") + F.col("_end")) / 2)
        .withColumn("_most", F.col("source_size") * F.lit(float(max_repeats)))
    )
    # The sources that fill up first stand first, so those that are full are a prefix.
    order = Window.orderBy(F.try_divide("_most", "_weight").asc_nulls_last(), F.col("_source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    total, weights = F.sum("source_size").over(everything), F.sum("_weight").over(everything)
    left = total - F.coalesce(F.sum("_most").over(earlier), F.lit(0.0))
    open_weight = weights - F.coalesce(F.sum("_weight").over(earlier), F.lit(0.0))
    filled = weighted.withColumn("_full", (F.col("_weight") > 0) & (F.col("_most") * open_weight <= left * F.col("_weight"))).withColumn("_total", total)
    taken = F.sum(F.when(F.col("_full"), F.col("_most")).otherwise(0.0)).over(everything)
    rest = F.sum(F.when(F.col("_full"), 0.0).otherwise(F.col("_weight"))).over(everything)
    share = F.when(F.col("_full"), F.col("_most")).otherwise(F.coalesce(F.try_divide(F.col("_weight") * (F.col("_total") - taken), rest), F.lit(0.0)))
    return filled.select("_source", "source_size", share.alias("target"), "_start", "_end")


def due(fraction: Column, start: Column, end: Column) -> Column:
    """The moment (0 to 1) by which a schedule has asked for this fraction of its source's words."""
    area = start + end
    # Nothing is due before the run begins, even where the schedule starts at 0.
    moment = F.try_divide(area * fraction, start + F.sqrt(F.greatest(start * start + (end - start) * area * fraction, F.lit(0.0))))
    return F.coalesce(moment, F.lit(0.0))


def plan_mixture(
    documents: DataFrame,
    text: str = "text",
    source: str = "source",
    key: str = "doc_id",
    schedules: tuple[tuple[float, float], ...] = SCHEDULES,
    max_repeats: int = 3,
    buckets: int = 4096,
    keep: list[str] | None = None,
) -> DataFrame:
    """Decide how often and when each document is used.

    New columns: ``size`` (words), ``source_size``, ``target``, ``taken`` (words used, repeats
    counted) and ``positions``, the moments of use in order.  A source passes through its
    documents in hash order, as often as its target asks, the last time in part; it misses
    its target by half a document at most.  Null sources are one source, the last
    by name.  Texts without words have size 0 and are used in each whole pass.  Equal
    rows are planned one by one.  Nothing depends on how the table is stored.

    A source is summed in up to ``buckets`` parts, so a large one is spread over many tasks.
    """
    made = ("size", "source_size", "target", "taken", "positions")
    columns = [c for c in (documents.columns if keep is None else keep) if c.lower() not in made]
    sized = documents.select(
        *[f"`{c}`" for c in columns],
        F.col(source).cast("string").alias("_source"),
        word_count(text).alias("size"),
        F.xxhash64(F.lit("mix"), key).alias("_order"),
    ).withColumn("_bucket", F.pmod("_order", F.lit(buckets)).cast("int"))
    parts = sized.groupBy("_source", "_bucket").agg(F.sum("size").alias("_words"))
    sizes = parts.groupBy("_source").agg(F.sum("_words").alias("source_size"))
    targets = source_targets(sizes, schedules, max_repeats).withColumnRenamed("_source", "_name")
    before = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        parts.withColumn("_offset", F.coalesce(F.sum("_words").over(before), F.lit(0)))
        .join(targets, F.col("_source").eqNullSafe(F.col("_name")))
        .select(F.col("_name"), F.col("_bucket").alias("_part"), "_offset", "source_size", "target", "_start", "_end")
    )
    inside = Window.partitionBy("_source", "_bucket").orderBy("_order", "size").rowsBetween(Window.unboundedPreceding, -1)
    passes = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    part_of_last = F.col("_at") + F.col("size") / 2 < F.col("target") - F.col("_passes") * F.col("source_size")
    fraction = lambda n: F.least(F.lit(1.0), (n * F.col("source_size") + F.col("_at")) / F.col("target"))
    return (
        sized.withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(offsets, F.col("_source").eqNullSafe(F.col("_name")) & (F.col("_bucket") == F.col("_part")))
        .withColumn("_at", F.col("_offset") + F.col("_inside"))
        .withColumn("_passes", passes)
        .withColumn("_uses", (F.col("_passes") + part_of_last.cast("int")).cast("int"))
        .select(
            *[f"`{c}`" for c in columns],
            "size",
            "source_size",
            "target",
            (F.col("size") * F.col("_uses")).alias("taken"),
            F.when(F.col("_uses") > 0, F.transform(F.sequence(F.lit(0), F.col("_uses") - 1), lambda n: due(fraction(n), F.col("_start"), F.col("_end"))))
            .otherwise(F.array().cast("array<double>"))
            .alias("positions"),
        )
    )


def mix_documents(documents: DataFrame, key: str = "doc_id", **options: object) -> DataFrame:
    """The training order: one row per use of a document, sorted by ``position``; options as in ``plan_mixture``."""
    planned = plan_mixture(documents, key=key, **options)
    columns = [c for c in documents.columns if c in planned.columns and c.lower() != "position"]
    uses = planned.select(*[f"`{c}`" for c in columns], F.explode("positions").alias("position"))
    return uses.orderBy("position", key)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mixture takes from each document, in order of first use."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    planned = plan_mixture(documents, keep=["doc_id"])
    return planned.orderBy(F.try_element_at("positions", F.lit(1)).asc_nulls_last(), F.xxhash64("doc_id"))
