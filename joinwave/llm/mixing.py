"""Mixing sources to target weights by Pareto order sampling (Rosén, 1997), in built-in functions only.

A source that must give 2.3 times its size gives two certain copies of every document. The other 0.3
is a sample without replacement in which documents have unequal chances: each is ranked by the odds of
a uniform draw divided by the odds of its chance, and the lowest ranks are taken. The size of that
sample is fixed in the unit of the targets, so a source misses its target by half a document at most.

The documents themselves are not shuffled: the outcome for a source is a single cut-off rank.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from joinwave.llm.rows import join_results, temp_column_name
from joinwave.sources.scratch import (
    MaterializedTable,
    materialize,
    scratch_scope,
    write_scratch,
)

# Gives the weight of each row of a table with one row per source, from its ``source`` column.
Weights = Callable[[Column], Column]

# A word: a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Without a priority of the caller's, a document of this size has the priority one half.
_TYPICAL_DOC_SIZE = 100


def word_count(text: Column | str = "text") -> Column:
    """The number of words in the text; zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def named_weights(weights: Mapping[str, float], others: float = 0.0) -> Weights:
    """The given weight for each named source, and ``others`` for the rest, null included."""
    return lambda source: F.coalesce(
        F.try_element_at(
            F.map_from_arrays(F.lit(list(weights)), F.lit(list(weights.values()))),
            source,
        ),
        F.lit(others),
    )


def cyclic_weights(weights: Sequence[float]) -> Weights:
    """The weights in turn, again and again, for the sources in order of their code points, null last."""

    def weight(source: Column) -> Column:
        position = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return F.lit(list(weights))[position % len(weights)]

    return weight


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    size: Column | None = None,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Decide how often the mix takes each document.

    The sources divide ``share`` times the size of the corpus by weight. No target exceeds
    ``max_copies`` times its source's size; the excess goes to the others by weight. ``size`` is the
    number of words unless given. A higher ``priority`` (0 to 1, null as 0) raises a document's chance
    of the last, uncertain copy; by default longer documents are preferred to stubs.

    Adds ``size``, ``source_size``, ``target``, ``chance``, ``copies`` and ``taken`` (size times copies).
    A null source is a source like any other. A document of size zero, as with a null text, gets its
    source's certain copies, and a source of size zero gets none. Draws depend only on ``seed`` and
    ``doc_id``, so reruns agree; rows whose ranks tie, such as repeated rows, are taken or left together.
    """
    size = F.coalesce((word_count() if size is None else size).cast("long"), F.lit(0))
    own_priority = temp_column_name()
    if priority is None:
        sized = docs.withColumn("size", size).withColumn(
            own_priority, F.expr(f"size / (size + {_TYPICAL_DOC_SIZE})")
        )
    else:
        sized = docs.withColumns(
            {
                "size": size,
                own_priority: F.least(F.greatest(priority, F.lit(0.0)), F.lit(1.0)),
            }
        )
    # 52 random bits, as a number strictly between 0 and 1.
    draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id").cast("long")), 12)
        + 0.5
    ) / 2.0**52
    key = F.struct("source")

    with scratch_scope(docs.sparkSession) as keep:
        slim = write_scratch(
            sized.select(
                "source",
                "size",
                F.col(own_priority).alias("priority"),
                draw.alias("draw"),
            )
        )
        quotas = materialize(_compute_quotas(slim, weights, share, max_copies))
        plan = materialize(
            quotas.rows.join(_compute_rank_cutoffs(slim, quotas), "key", "left"), keep
        )

    def decision(source: Column) -> dict[str, Column]:
        chance = _inclusion_probability(source, F.col(own_priority))
        copies = source.certain + F.when(
            _sampling_rank(draw, chance) <= source.cut_off, 1
        ).otherwise(0)
        totals = {"source_size": source.source_size, "target": source.target}
        return {
            **totals,
            "chance": chance,
            "copies": copies,
            "taken": copies * F.col("size"),
        }

    return join_results(sized, key, plan, decision).drop(own_priority)


def mix_sources(docs: DataFrame, weights: Weights, **options: object) -> DataFrame:
    """The mixed corpus: each row of ``docs``, unchanged, as often as ``plan_mix`` takes it with these options."""
    row = temp_column_name()
    planned = plan_mix(docs.withColumn(row, F.struct("*")), weights, **options)
    return planned.select(row, F.expr("explode(array_repeat(0, int(copies)))")).select(
        f"{row}.*"
    )


def _compute_quotas(
    slim: DataFrame, weights: Weights, share: float, max_copies: int
) -> DataFrame:
    """Each source's target, as ``certain`` whole copies and the ``fraction`` of one more."""
    sources = slim.groupBy("source").agg(
        F.expr("sum(size) AS source_size"),
        F.expr("ceil(sqrt(count(*))) AS bins"),
        # A sum of decimals is exact, so it does not depend on the order of the rows.
        F.expr(
            "double(try_divide(sum(CAST(size * priority AS decimal(24, 6))), sum(size))) AS mean_priority"
        ),
    )
    weighted = sources.withColumn("weight", weights(F.col("source")).cast("double"))
    weight = F.col("weight")
    source_size = F.col("source_size")
    cap = F.when(weight > 0, max_copies * source_size).otherwise(0)

    # Sources reach their caps in order of cap per weight. Supposing that all before a source are capped
    # gives a lower bound for the size per weight, and the highest of these bounds is attained.
    everything = Window.partitionBy()
    filling = Window.orderBy(F.try_divide(cap, weight), "source")
    capped = F.sum(cap).over(filling.rowsBetween(Window.unboundedPreceding, 0)) - cap
    weight_before = (
        F.sum(weight).over(filling.rowsBetween(Window.unboundedPreceding, 0)) - weight
    )
    left_over = share * F.sum(source_size).over(everything) - capped
    bounded = weighted.withColumn(
        "bound", F.try_divide(left_over, F.sum(weight).over(everything) - weight_before)
    )
    target = F.least(cap.cast("double"), weight * F.max("bound").over(everything))

    rate = "coalesce(try_divide(target, source_size), 0)"
    return bounded.withColumn("target", target).selectExpr(
        "struct(source) AS key",
        "source_size",
        "target",
        "bins",
        "mean_priority",
        f"floor({rate}) AS certain",
        f"{rate} - floor({rate}) AS fraction",
    )


def _inclusion_probability(source: Column, priority: Column) -> Column:
    """The source's fraction, tilted by priority so that it stays below 1 and its mean by size is kept."""
    fraction = source.fraction
    tilted = fraction + fraction * (1 - fraction) * (priority - source.mean_priority)
    return F.when(F.col("size") > 0, tilted).otherwise(0.0)


def _sampling_rank(draw: Column, chance: Column) -> Column:
    """The random odds divided by the odds of inclusion; null without a chance."""
    return F.try_divide(draw * (1 - chance), (1 - draw) * chance)


def _compute_rank_cutoffs(slim: DataFrame, quotas: MaterializedTable) -> DataFrame:
    """For each source the rank up to which its documents come nearest to the size of its sample.

    The ranks are counted into as many bins as a bin has documents, and only the bin in which the sample
    fills up is sorted. So neither step gives one task more than the square root of a source's rows.
    """

    def ranked(source: Column) -> dict[str, Column]:
        rank = _sampling_rank(
            F.col("draw"), _inclusion_probability(source, F.col("priority"))
        )
        place = F.struct(
            source.key.alias("key"),
            F.floor(source.bins * rank / (1 + rank)).alias("bin"),
        )
        return {
            "rank": rank,
            "place": place,
            "wanted": source.fraction * source.source_size,
        }

    rows = join_results(slim, F.struct("source"), quotas, ranked).filter(
        "rank IS NOT NULL"
    )
    bins = rows.groupBy("place", "wanted").agg(
        F.expr("sum(size) AS size"), F.expr("max(rank) AS highest")
    )
    in_order = Window.partitionBy("place.key").orderBy("place.bin")
    missing = F.col("wanted") - (F.sum("size").over(in_order) - F.col("size"))
    progress = bins.select(
        "place",
        "size",
        missing.alias("missing"),
        F.lag("highest").over(in_order).alias("below"),
    )
    last_bins = materialize(progress.filter("missing > 0 AND missing <= size"))

    inside = join_results(
        rows,
        F.col("place"),
        last_bins,
        lambda last: {"missing": last.missing, "below": last.below},
    )
    by_rank = inside.filter("missing IS NOT NULL").groupBy(
        "place.key", "missing", "below", "rank"
    )
    ties = by_rank.agg(F.expr("sum(size) AS size"))
    midpoint = (
        F.sum("size").over(Window.partitionBy("key").orderBy("rank"))
        - F.col("size") / 2
    )
    reached = F.when(midpoint <= F.col("missing"), F.col("rank")).otherwise(
        F.col("below")
    )
    return (
        ties.withColumn("reached", reached)
        .groupBy("key")
        .agg(F.max("reached").alias("cut_off"))
    )
