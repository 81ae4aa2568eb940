"""Mixing sources to target weights by hierarchical budgeting, with built-in functions only.

The sources form a tree, for example domain, language, source.  A token budget goes down the tree by the nodes' weights.
A node that cannot use its share (all its text, ``epochs`` times over) leaves the rest to its siblings; only what they
cannot use either reaches the siblings of its parent.  Each leaf then fills its budget with whole passes over its
documents and a prefix of one more pass, in an order drawn from the seed and the number of the pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage

#: Leading bits of a document's random position that are summed up before single documents are looked at.
BUCKET_BITS = 12


def count_words(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(nodes: DataFrame, parents: list[str], name: str) -> DataFrame:
    """Add ``budget``: the parent's ``given`` tokens split by ``weight``, none above its ``capacity``.

    Nodes are filled in the order of capacity per weight: the first ones are full, and the others share what is left.
    """
    ratio = F.col("capacity") / F.col("weight")
    order = Window.partitionBy(*parents).orderBy(ratio, name)
    whole = Window.partitionBy(*parents)
    before = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    marked = nodes.withColumn("full", ratio * open_weight <= F.col("given") - before)
    left = F.greatest(F.col("given") - F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0.0)).over(whole), F.lit(0.0))
    open_all = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(whole)
    part = left * F.col("weight") / F.greatest(open_all, F.col("weight"))
    return marked.withColumn("budget", F.when(F.col("full"), F.col("capacity")).otherwise(part)).drop("full")


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, float], fraction: float, epochs: int) -> DataFrame:
    """(levels, size, budget) for each leaf of (levels, size), where size is its number of tokens.

    ``weights`` gives node weights by path, such as "web/en"; a node without one weighs 1, and one of weight 0 gets
    nothing.  The whole budget is ``fraction`` of all tokens.
    """
    table = F.create_map(*[F.lit(x) for pair in (weights or {"": 1.0}).items() for x in (pair[0], float(pair[1]))])
    weight = lambda n: F.coalesce(F.try_element_at(table, F.concat_ws("/", *levels[:n])), F.lit(1.0))
    total = leaves.agg(F.sum("size").alias("total"))
    used = leaves
    for n in range(1, len(levels) + 1):
        used = used.where(weight(n) > 0)
    budgets = None
    for n, name in enumerate(levels, 1):
        nodes = used.groupBy(*levels[:n]).agg((F.sum("size") * F.lit(float(epochs))).alias("capacity")).withColumn("weight", weight(n))
        if budgets is None:
            nodes = nodes.withColumn("given", F.lit(float(fraction)) * total.scalar())
        else:
            nodes = nodes.join(budgets, levels[: n - 1])
        budgets = share_out(nodes, levels[: n - 1], name).select(*levels[:n], F.col("budget").alias("given"))
    return leaves.join(budgets.withColumnRenamed("given", "budget"), levels)


def mix(
    documents: DataFrame,
    levels: dict[str, Column],
    weights: dict[str, float],
    fraction: float = 0.5,
    epochs: int = 2,
    seed: int = 17,
) -> DataFrame:
    """The chosen documents with all their columns, once for each pass, and the pass in ``epoch`` (from 1).

    ``levels`` names the tree's levels from the top, each with the column that says where a document belongs; null is
    a node of its own, "unknown".  A leaf never exceeds its budget and falls short by less than one document.
    Documents without words cost nothing and come along with every full pass.  Repeated rows share one position and
    are taken or left together.  An input column named ``epoch`` is replaced; names that start
    with ``_mix_`` are reserved.
    """
    names = [f"_mix_{k}" for k in range(len(levels))]
    keyed = documents.withColumns(
        {n: F.coalesce(c.cast("string"), F.lit("unknown")) for n, c in zip(names, levels.values())} | {"_mix_key": F.xxhash64("doc_id", "text")}
    )
    counted = cut_lineage(keyed.select(*names, "_mix_key", count_words(F.col("text")).alias("_mix_tokens")))
    leaves = counted.groupBy(*names).agg(F.sum("_mix_tokens").alias("size"))
    plan = leaf_budgets(leaves, names, weights, fraction, epochs)
    size = F.greatest(F.col("size"), F.lit(1))
    passes = F.when(F.col("size") == 0, F.lit(1)).otherwise(F.floor(F.col("budget") / size)).cast("long")
    plan = cut_lineage(plan.select(*names, passes.alias("_mix_passes"), (F.col("budget") - passes * F.col("size")).alias("_mix_rest")))

    # Where the last, partial pass ends: first among ranges of positions, then among the documents of one range.
    position = F.xxhash64("_mix_key", F.lit(seed), F.col("_mix_passes") + 1)
    placed = counted.join(plan, names).withColumn("_mix_at", position).withColumn("_mix_range", F.shiftright("_mix_at", 64 - BUCKET_BITS))
    ranges = placed.groupBy(*names, "_mix_range", "_mix_rest").agg(F.sum("_mix_tokens").alias("tokens"))
    upto = F.sum("tokens").over(Window.partitionBy(*names).orderBy("_mix_range"))
    border = ranges.withColumn("upto", upto).where("upto > _mix_rest and upto - tokens <= _mix_rest")
    border = border.groupBy(*names).agg(F.min_by(F.struct("_mix_range", (F.col("upto") - F.col("tokens")).alias("before")), "_mix_range").alias("border"))
    edge = placed.join(border, names).where("_mix_range = border._mix_range")
    running = F.col("border.before") + F.sum("_mix_tokens").over(Window.partitionBy(*names).orderBy("_mix_at"))
    ends = edge.withColumn("running", running).where("running > _mix_rest").groupBy(*names).agg(F.min("_mix_at").alias("_mix_end"))
    ended = plan.join(ends, names, "left")

    taken = F.col("_mix_passes") + F.when(F.col("_mix_end").isNull() | (position < F.col("_mix_end")), 1).otherwise(0)
    taken = F.when(F.col("_mix_rest") > 0, taken).otherwise(F.col("_mix_passes"))
    chosen = keyed.join(ended, names).withColumn("_mix_taken", taken.cast("int")).where("_mix_taken > 0")
    out = chosen.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col("_mix_taken"))))
    return out.drop(*names, "_mix_key", "_mix_passes", "_mix_rest", "_mix_end", "_mix_taken")
