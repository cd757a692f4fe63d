"""Mixing a corpus to target shares of sources, languages and topics."""

from __future__ import annotations

import warnings
from functools import reduce
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.llm.groups import staged
from reelflow.llm.slices import once
from reelflow.session import checkpoint_root

#: Words that tell a topic, in lower case; a document belongs to the first topic it has a word of.
TOPICS = {
    "legal": ("license", "licensed", "copyright", "warranty", "court", "agreement"),
    "software": ("token", "password", "api", "http", "https", "function", "server", "config"),
    "contact": ("email", "mail", "phone", "tel", "address", "call"),
}
#: Target share of a value: its present share to this power, scaled to add up to 1.
POWERS = {"source": 0.7, "lang": 0.9, "topic": 0.9}
#: Share of a corpus's tokens that a mix keeps.
BUDGET = 0.6
#: Most sweeps over all dimensions, and the change of keep probabilities at which they end.
MAX_SWEEPS, CHANGE = 60, 1e-6
#: Cells that a task holds, and the most rows of a table that every task gets whole.
TASK_CELLS, BROADCAST_ROWS = 100_000, 500_000


def topic_of(text: Column, topics: dict[str, tuple[str, ...]] = TOPICS) -> Column:
    """The first topic that a lower-case text has a whole word of, or ``general``.

    Words are runs of letters and digits.  The plain search spares most texts the slower pattern.
    """

    def told(seeds: tuple[str, ...]) -> Column:
        whole = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(seeds)})(?![\p{{L}}\p{{N}}])"
        return reduce(or_, [F.contains(text, F.lit(seed)) for seed in seeds]) & text.rlike(whole)

    return F.coalesce(*[F.when(told(seeds), F.lit(name)) for name, seeds in topics.items()], F.lit("general"))


def _with_cells(docs: DataFrame, text: str, dimensions: tuple[str, ...]) -> DataFrame:
    """Add each document's tokens (its words) and its value of every dimension; null is a value of its own."""
    lower = docs.withColumn("_lower", once(F.lower(F.trim(F.coalesce(F.col(text), F.lit(""))))))
    tokens = F.when(F.col("_lower") == "", 0).otherwise(F.size(F.split("_lower", " "))).cast("double")
    values = {d: F.coalesce(F.col(d).cast("string"), F.lit("(none)")) for d in dimensions if d != "topic"}
    return lower.withColumns({"_tokens": tokens, "_topic": topic_of(F.col("_lower"))} | {f"_{d}": v for d, v in values.items()}).drop("_lower")


def due_tokens(sizes: DataFrame, power: float, budget: float) -> DataFrame:
    """Add ``due``: how many of each value's ``tokens`` a mix of ``budget`` tokens has.

    It is in proportion to the tokens to the power, but never more than there are: values
    too small for their share are due whole, and the others share what is left.
    """
    part, rate = F.pow("tokens", F.lit(power)), 0.0
    while True:
        whole = part * rate >= F.col("tokens")
        filled, parts = sizes.agg(F.sum(F.when(whole, F.col("tokens")).otherwise(0.0)), F.sum(F.when(whole, 0.0).otherwise(part))).first()
        # The rate only rises, as every value that is due whole leaves more to the others.
        if not parts or (budget - filled) / parts <= rate * (1 + 1e-12):
            return sizes.withColumn("due", F.least("tokens", part * rate))
        rate = (budget - filled) / parts


def rake(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """Iterative proportional fitting: add ``weight``, at most ``tokens``, that has every dimension's targets.

    ``cells`` has one row per combination of values, and ``targets`` has for each dimension
    a table of its values and their ``due`` weight.  Weights are scaled to one dimension's
    targets after the other until they stay.  A cell that reaches its tokens is held
    there, and the others of its value make up for it.  Targets that no weights can meet
    together are met as nearly as the last sweep does, with a warning.
    """
    checkpoint_root(cells.sparkSession)
    # Joins by a dimension of few values do not deal out the cells by them.
    few = {d: wanted.count() <= BROADCAST_ROWS for d, wanted in targets.items()}
    raked = cells.withColumn("weight", F.col("tokens"))
    for d, wanted in targets.items():
        due = wanted.select(d, F.col("due").alias(f"_due_{d}"))
        raked = raked.join(F.broadcast(due) if few[d] else due, d)
    raked = raked.coalesce(max(1, ceil(cells.count() / TASK_CELLS))).checkpoint()
    full = F.col("weight") >= F.col("tokens")
    for _ in range(MAX_SWEEPS):
        raked = raked.withColumn("_before", F.col("weight"))
        for d in targets:
            sums = raked.groupBy(d).agg(F.sum(F.when(full, F.col("weight")).otherwise(0.0)).alias("_full"), F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("_free"))
            due, reached = F.col(f"_due_{d}"), F.col("_full") + F.col("_free")
            factor = F.when(due < reached, due / reached).when(F.col("_free") > 0, (due - F.col("_full")) / F.col("_free")).otherwise(1.0)
            scaled = raked.join(F.broadcast(sums) if few[d] else sums, d)
            raked = scaled.withColumn("weight", F.least("tokens", F.col("weight") * factor)).drop("_full", "_free")
        raked = raked.checkpoint()
        if (raked.agg(F.max(F.abs(F.col("weight") - F.col("_before")) / F.col("tokens"))).first()[0] or 0.0) < CHANGE:
            break
    else:
        warnings.warn(f"weights still change by more than {CHANGE:g} after {MAX_SWEEPS} sweeps: the targets may contradict each other", stacklevel=2)
    return raked.select(*cells.columns, "weight")


def sampling_plan(docs: DataFrame, text: str = "text", powers: dict[str, float] = POWERS, budget: float = BUDGET) -> DataFrame:
    """Probability of keeping a token, for every combination of values that has tokens."""
    dimensions = tuple(powers)
    cells = _with_cells(docs, text, dimensions).groupBy(*[F.col(f"_{d}").alias(d) for d in dimensions]).agg(F.sum("_tokens").alias("tokens"))
    cells = staged(cells.where("tokens > 0"), "cells")
    kept = budget * (cells.agg(F.sum("tokens")).first()[0] or 0.0)
    targets = {d: due_tokens(cells.groupBy(d).agg(F.sum("tokens").alias("tokens")), power, kept) for d, power in powers.items()}
    return rake(cells, targets).select(*dimensions, (F.col("weight") / F.col("tokens")).alias("keep_probability"))


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", powers: dict[str, float] = POWERS, seed: int = 0, budget: float = BUDGET) -> DataFrame:
    """Sample documents so that their tokens have the target shares of every dimension.

    ``powers`` names the dimensions (columns of ``docs``, and ``topic``, which is told from
    the text) and how much each is evened out.  ``budget`` is the share of all tokens that
    are kept, as expected.  Returns the input's columns, and ``keep_probability``, for the
    documents drawn.  A document's probability is its cell's raked weight per token.
    Values with fewer tokens than their share of the budget stay whole, and the others
    fill it.

    The draw depends on ``seed`` and the key alone, so rows that repeat a key are drawn
    together.  Null values of a dimension are a value of their own.  Documents without
    words weigh nothing and stay.  An input column ``keep_probability`` is replaced.
    """
    plan = sampling_plan(docs, text, powers, budget).select(*[F.col(d).alias(f"_{d}") for d in powers], "keep_probability")
    placed = _with_cells(docs.drop("keep_probability"), text, tuple(powers))
    joined = placed.join(F.broadcast(plan) if plan.count() <= BROADCAST_ROWS else plan, [f"_{d}" for d in powers], "left")
    draw = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 52)) / float(1 << 52)
    probability = F.when(F.col("_tokens") == 0, 1.0).otherwise(F.col("keep_probability"))
    kept = joined.withColumn("keep_probability", probability).where(draw < F.col("keep_probability"))
    return kept.select(*[c for c in docs.columns if c != "keep_probability"], "keep_probability")

