"""Mixing sources to target weights by entropy balancing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.llm.text import text_or_empty, word_count
from shelfspark.session import checkpoint_root

# Newton steps at most; a step that leaves its bracket is replaced by halving.
MAX_STEPS = 60
TOLERANCE = 1e-6
# The tilt of a source that is taken as often as allowed.
FULL_TILT = 1e12
# Documents of one source and size are rounded in slices of about this many.
SLICE_ROWS = 5000
# Starting points tried for each source's rounding.
ROUNDINGS = 32


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_repeats: float) -> DataFrame:
    """Target size of each source: ``source``, ``source_size``, ``target``.

    Sources in code-point order, NULL last, get ``weights`` in turn and share
    ``share`` times all sizes in proportion.  No target exceeds
    ``most_repeats`` times its source's size; what is cut off is shared among
    the others by weight until no target is above.  So the sources that are
    full are those with the smallest ratio of capacity to weight, and one pass
    in that order finds how many: the level of those behind no longer fills
    the next.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = F.array(*[F.lit(float(w)) for w in weights])
    totals = totals.withColumn("weight", F.element_at(listed, (place % len(weights) + 1).cast("int")))
    totals = totals.withColumn("room", F.col("source_size") * F.lit(float(most_repeats)))
    before = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    earlier = before.rowsBetween(Window.unboundedPreceding, -1)
    left = F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(earlier), F.lit(0.0))
    level = left / F.sum("weight").over(before.rowsBetween(0, Window.unboundedFollowing))
    totals = totals.withColumn("level", level)
    fills = F.col("level") * F.col("weight") >= F.col("room")
    totals = totals.withColumn("open_level", F.min(F.when(~fills, F.struct(F.col("room") / F.col("weight"), "level"))).over(everything))
    target = F.least("room", F.coalesce(F.col("open_level.level") * F.col("weight"), F.col("room")))
    return totals.select("source", "source_size", target.alias("target"))


def balanced_tilts(histogram: DataFrame, targets: DataFrame, most_repeats: float) -> DataFrame:
    """The tilt of each source whose rates meet its target: ``source``, ``source_size``, ``target``, ``mean``, ``tilt``.

    Of all rates between 0 and ``most_repeats`` that give a source its target
    size, those closest to 1 in relative entropy are ``exp(tilt * size /
    mean)``, cut off at the bound.  The tilt is where the gradient of the convex
    dual is zero, that is, where the size reached equals the target.  Newton
    iterations solve this on the logarithm of both, which is nearly straight.
    Each is one aggregate over the histogram of sizes (``source``, ``size``,
    ``n``) for all sources, which also carries their state along; a bracket
    around each root keeps the steps safe.
    """
    stats = histogram.groupBy("source").agg(F.greatest(F.sum(F.col("size") * F.col("n")) / F.sum("n"), F.lit(1e-9)).alias("mean"))
    full = F.col("target") >= F.col("source_size") * float(most_repeats) * (1 - TOLERANCE)
    state = stats.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).select(
        "source", "source_size", "target", "mean", F.when(full, FULL_TILT).otherwise(0.0).alias("tilt"),
        F.lit(-1e4).alias("low"), F.lit(1e4).alias("high"), (~full).alias("open")).checkpoint()
    kept = ["source_size", "target", "mean", "tilt", "low", "high", "open"]
    rate = document_rate(F.col("tilt"), F.col("size"), F.col("mean"), most_repeats)
    mass = F.col("n") * F.col("size") * rate
    slope = F.when(rate < most_repeats, mass * F.col("size") / F.col("mean")).otherwise(0.0)
    for _ in range(MAX_STEPS):
        if state.filter("open").isEmpty():
            break
        sums = (histogram.join(state.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
                         .groupBy("source", *kept).agg(F.sum(mass).alias("reached"), F.sum(slope).alias("slope")))
        over = F.log(F.try_divide("reached", "target"))
        sums = sums.withColumns({
            "low": F.when(over < 0, F.col("tilt")).otherwise(F.col("low")),
            "high": F.when(over > 0, F.col("tilt")).otherwise(F.col("high")),
            "step": F.col("tilt") - over * F.col("reached") / F.when(F.col("slope") > 0, F.col("slope")),
            "open": F.col("open") & (F.abs(over) > TOLERANCE)})
        inside = F.coalesce((F.col("step") > F.col("low")) & (F.col("step") < F.col("high")), F.lit(False))
        moved = F.when(inside, F.col("step")).otherwise((F.col("low") + F.col("high")) / 2)
        state = sums.select("source", "source_size", "target", "mean", F.when(F.col("open"), moved).otherwise(F.col("tilt")).alias("tilt"),
                            "low", "high", (F.col("open") & (F.col("high") - F.col("low") > 1e-9)).alias("open")).checkpoint()
    return state.select("source", "source_size", "target", "mean", "tilt")


def document_rate(tilt, size, mean, most_repeats: float):
    """How often a document of ``size`` is taken on average."""
    return F.least(F.lit(float(most_repeats)), F.exp(F.least(F.lit(50.0), tilt * size / mean)))


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float = 1.5, most_repeats: int = 2) -> DataFrame:
    """How often each document enters a mix that gives every source its target size.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are not read.
    Sizes are words; targets are those of ``source_targets``.  Entropy balancing gives each size in a source its rate
    (``balanced_tilts``), and rates are rounded to copies: along a source's
    documents in order of size, a copy is due whenever the running sum of rates
    passes a whole number.  Where that sum starts is chosen for each source such
    that what it gives comes closest to its target; the rest is less than one
    document.  Within one size, a hash of the id decides who is taken, so reruns
    agree.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and
    ``copies`` (0 to ``most_repeats``).  A NULL text is empty, and a document
    without words is taken once.  NULL is a source like any other.  Repeated rows
    and rows without an id are rounded row by row.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select("doc_id", "source", word_count(text_or_empty()).alias("size")).checkpoint()
    histogram = sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    targets = source_targets(histogram.select("source", (F.col("size") * F.col("n")).alias("size")),
                             weights, share, most_repeats)
    tilts = balanced_tilts(histogram, targets, most_repeats)

    # Large groups of one size are dealt out to slices, each small enough to be ranked in one task.
    rated = histogram.join(tilts.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
    rate = F.when(F.col("size") > 0, document_rate(F.col("tilt"), F.col("size"), F.col("mean"), most_repeats)).otherwise(1.0)
    rated = rated.select("s", F.col("size").alias("z"), F.ceil(F.col("n") / SLICE_ROWS).alias("parts"), rate.alias("rate"),
                         "source_size", "target").checkpoint()
    same = F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z"))
    in_slice = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.col("parts")).alias("slice")
    slices = (sized.join(rated, same)
                   .groupBy("source", "size", in_slice).agg(
                       F.count(F.lit(1)).alias("n"), F.max("rate").alias("rate"), F.max("target").alias("target")))
    along = Window.partitionBy("source").orderBy("size", "slice").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.col("n") * F.col("rate")).over(along), F.lit(0.0))
    slices = slices.withColumn("before", before).checkpoint()

    def due(n: Column) -> Column:
        """Copies due after ``n`` documents of a slice."""
        return F.floor(F.col("before") + n * F.col("rate") + F.col("start") + F.lit(1e-9))

    tried = slices.withColumn("start", F.explode(F.array(*[F.lit(k / ROUNDINGS) for k in range(ROUNDINGS)])))
    tried = tried.groupBy("source", "start").agg(
        F.abs(F.sum(F.col("size") * (due(F.col("n")) - due(F.lit(0)))) - F.max("target")).alias("missed"))
    starts = tried.groupBy("source").agg(F.min(F.struct("missed", "start"))["start"].alias("start"))
    slices = slices.join(starts.withColumnRenamed("source", "o"), F.col("source").eqNullSafe(F.col("o"))).select(
        "o", F.col("size").alias("y"), F.col("slice").alias("k"), "before", "start").checkpoint()

    placed = sized.join(rated, same).select("*", in_slice)
    ranked = placed.withColumn("rank", F.row_number().over(
        Window.partitionBy("source", "size", "slice").orderBy(F.xxhash64("doc_id", "size"), "doc_id")))
    ranked = ranked.join(slices, F.col("source").eqNullSafe(F.col("o")) & (F.col("size") == F.col("y"))
                         & (F.col("slice") == F.col("k")))
    copies = F.least(F.lit(most_repeats), due(F.col("rank")) - due(F.col("rank") - 1)).cast("int")
    return ranked.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))
