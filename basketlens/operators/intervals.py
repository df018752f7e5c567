"""Interval sweeps over the 32-bit address space.

``single_label_ranges`` takes labelled closed intervals [lo, hi] and returns
the maximal runs of consecutive addresses covered by intervals of exactly one
label (an address covered by two labels, or none, lies in no run).

The sweep is distributed by cutting the address space into 2**range_bits
ranges: every interval is clipped to the ranges it touches, and each range is
swept on its own (windows partitioned by range). Runs that touch a range edge
are then chained across ranges; there are at most two such runs per range, so
that last step handles at most 2 * 2**range_bits rows whatever the input size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .broadcast import sized_side


def single_label_ranges(intervals: DataFrame, range_bits: int = 8) -> DataFrame:
    """Maximal runs covered by a single label. Input columns: lo, hi, label."""
    shift = 32 - range_bits
    r_lo = F.expr(f"shiftleft(r, {shift})")
    r_hi = F.expr(f"shiftleft(r + 1, {shift}) - 1")

    pieces = (intervals.where(F.col("label").isNotNull())
              .withColumn("r", F.explode(F.sequence(F.expr(f"shiftright(lo, {shift})"),
                                                    F.expr(f"shiftright(hi, {shift})"))))
              .select("r", "label", F.greatest("lo", r_lo).alias("lo"),
                      F.least("hi", r_hi).alias("hi")))

    # Coverage changes per (range, label, position).
    events = pieces.select("r", "label", F.col("lo").alias("pos"), F.lit(1).alias("d")).unionByName(
        pieces.select("r", "label", (F.col("hi") + 1).alias("pos"), F.lit(-1).alias("d")))
    per_label = events.groupBy("r", "label", "pos").agg(F.sum("d").alias("d"))
    w_label = Window.partitionBy("r", "label").orderBy("pos")
    active = (F.sum("d").over(w_label.rowsBetween(Window.unboundedPreceding, 0)) > 0).cast("int")
    flips = (per_label.withColumn("active", active)
             .withColumn("flip", F.col("active") - F.lag("active", 1, 0).over(w_label))
             .where(F.col("flip") != 0))

    # Numeric label ids, so one running sum identifies the only active label.
    labels = (intervals.select("label").where(F.col("label").isNotNull()).distinct()
              .withColumn("label_id", F.dense_rank().over(Window.orderBy("label")).cast("long")))
    ids = sized_side(labels)
    flips = flips.join(ids.frame, "label")

    per_pos = flips.groupBy("r", "pos").agg(F.sum("flip").alias("a"),
                                            F.sum(F.col("flip") * F.col("label_id")).alias("s"))
    w_pos = Window.partitionBy("r").orderBy("pos")
    running = Window.partitionBy("r").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    segments = (per_pos.select("r", "pos",
                               F.sum("a").over(running).alias("n_active"),
                               F.sum("s").over(running).alias("id_sum"),
                               F.lead("pos").over(w_pos).alias("next_pos"))
                .where((F.col("n_active") == 1) & F.col("next_pos").isNotNull())
                .select("r", F.col("pos").alias("lo"), (F.col("next_pos") - 1).alias("hi"),
                        F.col("id_sum").alias("label_id")))

    # Merge adjacent single-label segments inside each range.
    w_seg = Window.partitionBy("r").orderBy("lo")
    starts_run = ((F.lag("hi").over(w_seg) + 1 != F.col("lo"))
                  | (F.lag("label_id").over(w_seg) != F.col("label_id"))
                  | F.lag("hi").over(w_seg).isNull())
    runs = (segments.withColumn("new", starts_run.cast("int"))
            .withColumn("run", F.sum("new").over(w_seg.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("r", "run").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"),
                                     F.first("label_id").alias("label_id")))

    # Chain runs across range edges; at most two edge runs per range.
    at_edge = (F.col("lo") == r_lo) | (F.col("hi") == r_hi)
    inner_runs = runs.where(~at_edge).select("lo", "hi", "label_id")
    edge_runs = runs.where(at_edge).select("lo", "hi", "label_id")
    w_edge = Window.orderBy("lo")
    chain_start = ((F.lag("hi").over(w_edge) + 1 != F.col("lo"))
                   | (F.lag("label_id").over(w_edge) != F.col("label_id"))
                   | F.lag("hi").over(w_edge).isNull())
    chained = (edge_runs.withColumn("new", chain_start.cast("int"))
               .withColumn("chain", F.sum("new").over(
                   w_edge.rowsBetween(Window.unboundedPreceding, 0)))
               .groupBy("chain").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"),
                                     F.first("label_id").alias("label_id"))
               .select("lo", "hi", "label_id"))
    return inner_runs.unionByName(chained).join(ids.frame, "label_id").select("lo", "hi", "label")
