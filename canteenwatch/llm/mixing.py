"""Mix the sources of a corpus to target weights.

Sources form a tree of domain, language and source. The token budget is divided
from the root down in proportion to the weights. A node never gets more than
its documents can give in the allowed number of epochs; what it leaves over
goes to its siblings first, and beyond them only when the whole branch is
exhausted. Each leaf then fills its budget with whole epochs and a prefix of
one more, in an order drawn anew for every epoch.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canteenwatch.llm.tables import stored
from canteenwatch.llm.text import words

LEVELS = ("domain", "language", "origin")
# Shares among siblings; what is not named has a weight of 1.
WEIGHTS: Mapping[str, Mapping[str, float]] = {
    "domain": {"prose": 9.0, "tables": 1.0},
    "language": {"en": 4.0, "de": 2.0, "es": 2.0, "fr": 2.0},
}
MAX_EPOCHS = 3
SEED = 17
# The order of a leaf is first summed in this many ranges, so that no task ever
# sorts a whole leaf.
ORDER_RANGES = 4096
# Up to this many leaves, their shares are sent to every task and the rows stay where they are.
BROADCAST_LEAVES = 100_000


def leaf_columns() -> dict[str, Column]:
    """The path of a document in the tree, from its text, lang and source.

    A document whose text has at least one `` | `` for every five words is a
    table. A null language or source is a node of its own, named ``unknown``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    bars = F.size(F.split(text, r" \| ")) - 1
    return {
        "domain": F.when(bars * 5 >= F.greatest(F.size(words(text)), F.lit(1)), "tables").otherwise("prose"),
        "language": F.coalesce(F.col("lang"), F.lit("unknown")),
        "origin": F.coalesce(F.col("source"), F.lit("unknown")),
    }


def _order(epoch: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), epoch, F.col("doc_id"))


def _divide(nodes: DataFrame, level: str, parents: tuple[str, ...], weights: Mapping[str, float]) -> DataFrame:
    """Divide each parent's ``budget`` among its children within their ``capacity``.

    With the children in order of capacity per weight, a common level of tokens
    per weight is reached when the smaller ones are full; it is the highest of
    the levels found by calling the first k children full.
    """
    weight = F.lit(1.0)
    for name, value in weights.items():
        weight = F.when(F.col(level) == name, F.lit(float(value))).otherwise(weight)
    siblings = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(0))
    ordered = siblings.orderBy(F.col("capacity") / F.col("weight"), level)
    full = F.coalesce(F.sum("capacity").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(ordered.rowsBetween(0, Window.unboundedFollowing))
    return (nodes.withColumn("weight", weight)
            .withColumn("reached", (F.col("budget") - full) / open_weight)
            .withColumn("budget", F.least(F.col("capacity").cast("double"),
                                          F.col("weight") * F.max("reached").over(siblings)))
            .drop("weight", "reached"))


def leaf_budgets(leaves: DataFrame, share: float = 1.0, max_epochs: int = MAX_EPOCHS,
                 weights: Mapping[str, Mapping[str, float]] = WEIGHTS) -> DataFrame:
    """Add ``budget`` (tokens, double) to ``leaves`` (domain, language, origin, tokens).

    The budgets add up to ``share`` of all tokens, or to what ``max_epochs``
    epochs of everything hold where that is less.
    """
    budgets = leaves.agg((F.sum("tokens") * share).alias("budget"))
    for depth, level in enumerate(LEVELS):
        parents = LEVELS[:depth]
        nodes = leaves.groupBy(*parents, level).agg((F.sum("tokens") * max_epochs).alias("capacity"))
        joined = nodes.join(budgets, list(parents)) if parents else nodes.crossJoin(F.broadcast(budgets))
        budgets = _divide(joined, level, parents, weights.get(level, {})).drop("capacity")
    return leaves.join(budgets, list(LEVELS))


def mixed_copies(docs: DataFrame, share: float = 1.0, max_epochs: int = MAX_EPOCHS,
                 weights: Mapping[str, Mapping[str, float]] = WEIGHTS, seed: int = SEED) -> DataFrame:
    """How many epochs take each row of ``docs``.

    Columns: doc_id; domain, language, origin, the row's leaf; n_tokens, its
    words; copies, the epochs that take it; row, all its columns. Documents have
    doc_id, text, lang and source, and any others. Rows with the same
    doc_id stand at the same place of the order, so a prefix takes all or none
    of them. Documents without words take no room and are in every epoch begun.
    An empty table gives no rows.
    """
    added = {**leaf_columns(), "n_tokens": F.size(words(F.col("text"))).cast("long")}
    placed = docs.select("doc_id", *[column.alias(name) for name, column in added.items()], F.struct("*").alias("row"))
    narrow = stored(placed.select("doc_id", "n_tokens", *LEVELS), "mix_tokens")
    leaves = narrow.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("tokens"))
    budgets = stored(
        leaf_budgets(leaves, share, max_epochs, weights)
        .withColumn("epochs", F.coalesce(F.floor(F.col("budget") / F.when(F.col("tokens") > 0, F.col("tokens"))),
                                         F.lit(0)))
        .withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens")), "mix_budgets")

    # Where the last, partial epoch of each leaf ends: first the range of the
    # order, then the place within that range.
    width = (1 << 64) // ORDER_RANGES
    ordered = narrow.join(budgets.select(*LEVELS, "epochs", "rest"), list(LEVELS)).withColumn(
        "order", _order(F.col("epochs"), seed)).withColumn("range", F.floor(F.col("order") / width))
    before = Window.partitionBy(*LEVELS).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ordered.groupBy(*LEVELS, "range").agg(F.sum("n_tokens").alias("held"), F.first("rest").alias("limit"))
    ranges = ranges.withColumn("held_before", F.coalesce(F.sum("held").over(before), F.lit(0)))
    cut_range = ranges.filter("held_before <= limit and held_before + held > limit").drop("held", "limit")
    within = Window.partitionBy(*LEVELS).orderBy("order")  # rows at the same place count together
    first_out = (ordered.join(cut_range, [*LEVELS, "range"])
                 .withColumn("end", F.col("held_before") + F.sum("n_tokens").over(within))
                 .filter("end > rest").groupBy(*LEVELS).agg(F.min("order").alias("first_out")))
    plan = budgets.select(*LEVELS, "epochs").join(first_out, list(LEVELS), "left")
    if budgets.count() <= BROADCAST_LEAVES:
        plan = F.broadcast(plan)

    in_prefix = F.coalesce(_order(F.col("epochs"), seed) < F.col("first_out"), F.lit(False))
    return placed.join(plan, list(LEVELS)).withColumn(
        "copies", (F.col("epochs") + in_prefix.cast("long")).cast("int")).drop("epochs", "first_out")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus itself: the columns of ``docs``, a row for each epoch that takes it."""
    chosen = mixed_copies(docs, **options).filter("copies > 0")
    epochs = chosen.withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return epochs.select("row.*")
