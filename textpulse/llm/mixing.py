"""Mix sources to target weights by filling each source's word budget exactly.

A source's budget is first met with whole copies of all its documents, then with a
subset: documents are counted by exact word count, every length gives its share,
and a bounded knapsack over the remaining counts fills what is left. Only counts
reach the knapsack. Which documents of a length are taken follows from a seeded
hash, so a run that is repeated takes the same ones.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textpulse.llm.store import stored

#: Words left for the knapsack after the proportional and greedy part.
KNAPSACK_WORDS = 1 << 17
#: Documents of one source and length are ranked in this many slices of the seeded hash.
SLICES = 4096


def word_count(text: Column) -> Column:
    """Words of a text (runs of anything but ASCII white space); null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def fill_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that their words come to ``budget``.

    The sum is the largest not above ``budget`` that the last step can reach. Sizes are
    positive and distinct. If all documents together do not exceed the budget, all are taken.
    """
    total = int(sizes @ counts)
    if budget >= total:
        return counts.copy()
    taken = (counts * (budget / total)).astype(np.int64)
    rest = budget - int(sizes @ taken)
    for i in np.argsort(-sizes):
        more = min(int(counts[i] - taken[i]), max(0, rest - KNAPSACK_WORDS) // int(sizes[i]))
        taken[i] += more
        rest -= more * int(sizes[i])
    reach, steps, mask = 1, [], (1 << (rest + 1)) - 1
    for i in np.argsort(sizes):
        left, lot = min(int(counts[i] - taken[i]), rest // int(sizes[i])), 1
        while left and not reach >> rest & 1:
            lot = min(lot, left)
            steps.append((i, lot, reach))
            reach |= reach << lot * int(sizes[i]) & mask
            left, lot = left - lot, lot * 2
    at = reach.bit_length() - 1
    for i, lot, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += lot
            at -= lot * int(sizes[i])
    return taken


def source_targets(totals: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """``target`` words of every source from ``grp`` and ``source_size``, one row per source.

    Sources in order of ``grp`` get the weights in turn. Together they get ``share`` times all
    words. A target stops at ``most`` times its source's size; what it would have had
    beyond goes to the others by weight until none is above its limit.
    """
    everything = Window.partitionBy()
    in_turn = F.element_at(F.array(*map(F.lit, weights)),
                           F.pmod(F.row_number().over(Window.orderBy("grp")) - 1, F.lit(len(weights))) + 1)
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "grp")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    free = F.when(F.col("limit") > F.col("level") * F.col("weight"), F.struct("place", "level"))
    return (totals.withColumn("weight", in_turn.cast("double"))
            .withColumn("limit", F.col("source_size") * F.lit(float(most)))
            .withColumn("place", F.row_number().over(by_limit)).withColumn("level", level)
            .withColumn("level", F.min(free).over(everything)["level"])
            .select("grp", "source_size", F.coalesce(F.least("limit", F.col("level") * F.col("weight")),
                                                     F.col("limit")).alias("target")))


def mix_sources(docs: DataFrame, weights: list[float], share: float, most: float = 2.0, seed: int = 17,
                row_id: str = "doc_id", text: str = "text", source: str = "source",
                keep: list[str] | None = None) -> DataFrame:
    """Says of every document how many of its words a weighted mix of the sources takes.

    Sources are sorted by code point, null as a source of its own last; for their targets see
    ``source_targets``. A document is taken whole, never more than ``ceil(most)`` times.
    Returns the columns ``keep`` (default all) with ``size``, ``source_size``, ``target`` and
    ``taken``; a column of ``docs`` with such a name is replaced. Null and blank texts have
    size 0 and take nothing. Of rows that share an id, each counts as a document.
    """
    kept = docs.columns if keep is None else keep
    hashed = F.xxhash64(F.lit(seed), F.col(row_id))
    sized = docs.select(F.struct(*kept).alias("row"), word_count(F.col(text)).alias("size"), hashed.alias("order"),
                        F.coalesce(F.concat(F.lit("0"), F.col(source)), F.lit("1")).alias("grp"),
                        F.pmod(hashed, F.lit(SLICES)).alias("slice"))
    slices = stored(sized.groupBy("grp", "size", "slice").agg(F.count("*").alias("docs")), "mix")
    lengths = slices.groupBy("grp", "size").agg(F.sum("docs").alias("docs"))
    targets = source_targets(lengths.groupBy("grp").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size")),
                             weights, share, most)

    def choose(source_rows: pd.DataFrame) -> pd.DataFrame:
        sizes, counts = source_rows["size"].to_numpy(), source_rows["docs"].to_numpy()
        whole, target = int(source_rows["source_size"].iloc[0]), source_rows["target"].iloc[0]
        copies = int(target // whole) if whole else 0
        some = sizes > 0
        more = np.zeros(len(sizes), np.int64)
        if some.any():
            more[some] = fill_budget(sizes[some], counts[some], round(target - copies * whole))
        return source_rows[["grp", "size", "source_size", "target"]].assign(copies=copies, more=more)

    chosen = lengths.join(targets, "grp").groupBy("grp").applyInPandas(
        choose, "grp string, size long, source_size long, target double, copies long, more long")
    earlier = Window.partitionBy("grp", "size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    plan = (slices.withColumn("earlier", F.coalesce(F.sum("docs").over(earlier), F.lit(0)))
            .join(chosen, ["grp", "size"]).drop("docs"))
    place = F.row_number().over(Window.partitionBy("grp", "size", "slice").orderBy("order")) + F.col("earlier")
    taken = F.col("size") * (F.col("copies") + F.when(place <= F.col("more"), 1).otherwise(0))
    new = ["size", "source_size", "target", "taken"]
    return (sized.join(plan, ["grp", "size", "slice"]).withColumn("taken", taken)
            .select(*[F.col("row")[c].alias(c) for c in kept if c not in new], *new))
