"""Mixing sources to target weights by entropy balancing.

The rates at which documents are taken stay as close as possible, in relative
entropy over documents, to their starting rates while every source reaches its
target number of words. The solution tilts each rate by the exponential of the
document's size times its source's multiplier in the dual problem, up to the
largest rate allowed, and Newton steps over the whole corpus find the multipliers.
So a source that must grow repeats its long documents first, and one that must
shrink keeps its short ones. The rates are then rounded to copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atelier.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
PLACES = 4096
SHARES = 64
STEPS, TOLERANCE = 100, 1e-9


def cyclic_targets(sources: DataFrame, *, weights: int = 3, cap: float = 3.0) -> DataFrame:
    """Targets for ``sources(group, words)``: all words shared by the weights 1, 2, ..., repeating.

    Groups are taken in order, null last. No target exceeds ``cap`` times its
    group's words; what is too much goes to the others by weight. That gives each
    group its weight times one common level, or its cap if that is lower.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("group.source").asc_nulls_last())
    weighted = sources.withColumn("weight", (F.row_number().over(by_name) - 1) % weights + 1).withColumn("most", cap * F.col("words"))
    first_full = Window.orderBy(F.col("most") / F.col("weight"), "group")
    left = F.sum("words").over(everything) - F.coalesce(F.sum("most").over(first_full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = left / F.sum("weight").over(first_full.rowsBetween(0, Window.unboundedFollowing))
    levels = weighted.withColumn("level", level)
    common = F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(F.col("most") / F.col("weight"), "group", "level"))).over(everything)
    return levels.select("group", F.least("most", F.coalesce(F.col("weight") * common["level"], "most")).alias("target"))


def _rate(cap: float) -> Column:
    """``prior * exp(multiplier * size)``, at most ``cap``; the exponent is limited first, as it may be huge."""
    most = F.log(F.lit(cap) / F.col("prior"))
    return F.when(F.col("multiplier") * F.col("size") >= most, F.lit(cap)).otherwise(F.col("prior") * F.exp(F.least(F.col("multiplier") * F.col("size"), most)))


def balance(rows: DataFrame, targets: DataFrame, *, cap: float = 3.0) -> DataFrame:
    """Multipliers by which the groups of ``rows(group, size, prior)`` reach ``targets(group, target)``.

    ``multiplier`` is the group's dual variable: its documents get the rate
    ``prior * exp(multiplier * size)``, at most ``cap``. The words that a group gives
    rise with it, and their shortfall is the gradient of the dual. Newton steps that
    would leave the range known to hold the solution halve that range instead. A
    target of ``cap`` times the group's words or more ends at the cap.
    """
    cells = stored(rows.where("size > 0").groupBy("group", "size", "prior").agg(F.count("*").alias("n")))
    full = F.max(F.log(F.lit(cap) / F.col("prior")) / F.col("size"))
    ranges = cells.groupBy("group").agg(F.sum(F.col("n") * F.col("size")).alias("words"), F.greatest(full, F.lit(0.0)).alias("high"))
    start = F.when(F.col("target") >= F.lit(cap * (1 - TOLERANCE)) * F.col("words"), F.col("high")).otherwise(0.0)
    state = targets.join(ranges, "group").select("group", "target", start.alias("multiplier"), F.lit(None).cast("double").alias("low"), "high").checkpoint()
    given, slope = F.col("n") * F.col("size") * F.col("rate"), F.when(F.col("rate") < cap, F.col("n") * F.col("size") * F.col("size") * F.col("rate")).otherwise(0.0)
    for _ in range(STEPS):
        rated = cells.join(state, "group").withColumn("rate", _rate(cap))
        short = F.col("target") - F.sum(given)
        sums = rated.groupBy("group", "target", "multiplier", "low", "high").agg(short.alias("short"), F.sum(slope).alias("slope"))
        sums = sums.withColumn("low", F.when(F.col("short") > 0, F.col("multiplier")).otherwise(F.col("low"))).withColumn("high", F.when(F.col("short") < 0, F.col("multiplier")).otherwise(F.col("high")))
        newton = F.col("multiplier") + F.try_divide("short", "slope")
        inside = (newton > F.coalesce("low", F.lit(float("-inf")))) & (newton < F.col("high"))
        middle = (F.coalesce("low", 2 * F.col("high") - 1) + F.col("high")) / 2
        moved = F.abs("short") > TOLERANCE * F.col("target")
        step = F.when(~moved, F.col("multiplier")).when(inside, newton).otherwise(middle)
        state = sums.select("group", "target", step.alias("multiplier"), "low", "high", moved.alias("moved")).checkpoint()
        if state.where("moved").isEmpty():
            break
        state = state.drop("moved")
    return targets.join(state.select("group", "multiplier"), "group", "left").select("group", "target", F.coalesce("multiplier", F.lit(0.0)).alias("multiplier"))


def _round(rated: DataFrame) -> DataFrame:
    """Turn rates into words taken so that every group meets its target to the word.

    Every document gives the whole part of its rate as copies. The words still
    missing come from further copies in a fixed random order, in which larger
    remainders come earlier, and the last of them is cut. The order is cut into
    places, so only the place where a group's target is met is walked row by row.
    """
    chance = (F.pmod(F.xxhash64("doc_id", F.lit("mixing")), F.lit(1 << 30)) + 0.5) / (1 << 30)
    whole = F.floor(F.col("rate") + TOLERANCE)
    turn = chance / F.greatest(F.col("rate") - whole, F.lit(1e-12))
    rated = rated.withColumn("whole", whole * F.col("size")).withColumn("turn", turn)
    rated = rated.withColumn("place", F.least(F.floor(F.col("turn") * (PLACES // 2)), F.lit(PLACES)).cast("int"))
    # Stored, so that the sums are made by place and not by group, where a large source would meet in one task.
    sums = stored(rated.groupBy("group", "target", "place").agg(F.sum("size").alias("here"), F.sum("whole").alias("whole")))
    group, before = Window.partitionBy("group"), Window.partitionBy("group").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    missing = F.round("target").cast("long") - F.sum("whole").over(group) - F.coalesce(F.sum("here").over(before), F.lit(0))
    joined = rated.join(sums.select("group", "place", "here", missing.alias("missing")), ["group", "place"])
    met = (F.col("missing") > 0) & (F.col("missing") < F.col("here"))
    row_before = Window.partitionBy("group").orderBy("turn", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    walked = F.col("missing") - F.coalesce(F.sum("size").over(row_before), F.lit(0))
    extra = F.greatest(F.lit(0), F.least("size", walked))
    apart = joined.where(~met).withColumn("extra", F.when(F.col("missing") > 0, F.col("size")).otherwise(0))
    return apart.unionByName(joined.where(met).withColumn("extra", extra)).withColumn("taken", F.col("whole") + F.col("extra"))


def mix_sources(documents: DataFrame, *, cap: float = 3.0, prior: str = "1.0") -> DataFrame:
    """How many words of each document a mix takes whose sources have cyclic weights.

    Takes ``documents(doc_id, text, source)`` with distinct ids; ``prior`` is an SQL
    expression over their columns for the rate a document starts from. Returns
    ``doc_id, size`` (words), ``source_size, target, taken``. ``taken`` counts
    repeats, is at most ``cap`` times the size, and adds up to its source's target;
    one copy in each source may be cut for that. A null source is a source of its
    own, and null and blank texts have no words. Reruns give the same mix, and an
    empty table an empty one.
    """
    size = F.regexp_count(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(WORD)).cast("long")
    sized = stored(documents.select("doc_id", F.struct("source").alias("group"), size.alias("size"), F.expr(prior).cast("double").alias("prior")))
    sources = stored(sized.groupBy("group").agg(F.sum("size").alias("words")))
    multipliers = balance(sized, cyclic_targets(sources, cap=cap), cap=cap).join(sources, "group")
    # A large source meets its multiplier in many shares, not in one task.
    share = F.pmod(F.xxhash64("doc_id"), F.lit(SHARES)).cast("int").alias("share")
    shared = multipliers.select("*", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share"))
    rated = sized.select("*", share).join(shared, ["group", "share"]).drop("share").withColumn("rate", _rate(cap))
    return _round(rated).select("doc_id", "size", F.col("words").alias("source_size"), "target", F.col("taken").cast("long").alias("taken"))
