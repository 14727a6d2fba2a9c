"""Mixing sources to target weights by temperature.

Each source's share of the tokens is raised to an exponent between 0 (all
sources alike) and 1 (as they come), and the results are scaled to weights. The
exponent is found by narrowing an interval until the weights meet a target
entropy or repetition limit. The weights then become a plan of passes: the
documents of a source lie in blocks, each pass takes the blocks in a new random
order, and the last pass ends where the source's token budget does.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstar.llm.tables import stored
from tripstar.operators.joins import broadcast_if_bounded

_STEPS = 16


def find_exponent(sources: DataFrame, target_entropy: float, max_repeats: float, rounds: int = 6) -> float:
    """The largest exponent whose weights have ``target_entropy`` (a share of
    the largest possible), or a larger one if a source would else be passed
    over more than ``max_repeats`` times.

    ``sources`` has the ``tokens`` of each source. Each round tests several
    exponents in one aggregation, so sources are never gathered.
    """
    total, largest, number = sources.agg(F.sum("tokens"), F.max("tokens"), F.count("*")).first()
    if not total or number < 2:
        return 1.0
    smallest = sources.agg(F.min("tokens")).first()[0]
    # Every source has (its tokens / the largest source's) ** (exponent - 1) passes.
    least = 1 - math.log(max_repeats) / math.log(largest / smallest) if largest > smallest else 0.0
    low, high = 0.0, 1.0
    share = F.col("tokens") / F.lit(float(total))
    for _ in range(rounds):
        tried = [low + (high - low) * i / _STEPS for i in range(_STEPS + 1)]
        sums = [F.sum(F.pow(share, e)) for e in tried] + [F.sum(F.pow(share, e) * F.log(share)) for e in tried]
        values = sources.agg(*[s.alias(f"s{i}") for i, s in enumerate(sums)]).first()
        entropies = [math.log(values[i]) - e * values[i + _STEPS + 1] / values[i] for i, e in enumerate(tried)]
        enough = [i for i, entropy in enumerate(entropies) if entropy >= target_entropy * math.log(number) - 1e-12]
        at = max(enough, default=0)
        low, high = tried[at], tried[min(at + 1, _STEPS)]
    return max(0.0, least, low)


def _order(*parts: Column | str) -> Column:
    """A number in [0, 1) that follows from the parts like a random one."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 52)) / F.lit(float(1 << 52))


def mix_sources(
    docs: DataFrame, target_entropy: float = 0.95, max_repeats: float = 2.0, block_tokens: int = 1 << 16, seed: int = 11,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """``docs`` with ``tokens``, ``pass`` (from 0) and ``position``; a row per
    time that a document is to be read. Reading by ``position`` keeps close to
    the weights from start to end.

    The budget is the smallest that reads every document at least once: the
    source with the largest share is passed over once, all others once or
    more, up to ``max_repeats`` times. Tokens are counted as words, at least
    one a document, so null and empty texts count too. Null is a source like
    any other. Columns of ``docs`` with the names added here are replaced.
    """
    words = F.size(F.array_remove(F.split(F.coalesce(text_col, F.lit("")), r"\s+"), ""))
    source = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    whole = docs.drop("tokens", "pass", "position").withColumn("_source", source).withColumn("_key", F.xxhash64(id_col, text_col))
    counted = stored(whole.select("_source", "_key", F.greatest(words, F.lit(1)).cast("bigint").alias("tokens")), "tokens")
    sources = stored(counted.groupBy("_source").agg(F.sum("tokens").alias("tokens")), "sources")
    exponent = find_exponent(sources, target_entropy, max_repeats)
    largest = sources.agg(F.max("tokens")).first()[0] or 1
    plan = sources.select(
        "_source", F.pow(F.lit(float(largest)) / F.col("tokens"), 1 - exponent).alias("_passes"), F.ceil(F.col("tokens") / block_tokens).alias("_blocks")
    )
    return _realise(whole, words, plan, counted, seed)


def _realise(whole: DataFrame, words: Column, plan: DataFrame, counted: DataFrame, seed: int) -> DataFrame:
    """A row per reading of each document of ``whole``, by ``plan``'s passes."""
    plan = stored(plan, "plan")
    block = F.pmod(F.xxhash64("_key", F.lit(seed)), F.col("_blocks"))
    last = F.floor("_passes").cast("int")
    # The last pass is partial: blocks come in its order until their tokens reach the source's budget.
    blocks = counted.join(plan, "_source").groupBy("_source", block.alias("_block"), "_passes", last.alias("_last")).agg(F.sum("tokens").alias("tokens"))
    blocks = stored(blocks.withColumn("_at", _order("_source", "_block", "_last", F.lit(seed))), "blocks")
    slots = blocks.groupBy("_source", F.floor(F.col("_at") * 1024).alias("_slot"), "_passes", "_last").agg(F.sum("tokens").alias("tokens"))
    by_slot = Window.partitionBy("_source").orderBy("_slot")
    within = Window.partitionBy("_source", "_slot").orderBy("_at", "_block")
    every = Window.partitionBy("_source")
    slots = slots.withColumn("_before", F.sum("tokens").over(by_slot) - F.col("tokens")).withColumn("_all", F.sum("tokens").over(every))
    reached = blocks.withColumn("_slot", F.floor(F.col("_at") * 1024)).join(slots.select("_source", "_slot", "_before", "_all"), ["_source", "_slot"])
    start = F.col("_before") + F.sum("tokens").over(within) - F.col("tokens")
    taken = reached.withColumn("_start", start).where(F.col("_start") + F.col("tokens") / 2 <= (F.col("_passes") - F.col("_last")) * F.col("_all"))
    # They are the first in that order, so the place of the last one tells them all from the rest.
    ends = taken.groupBy("_source").agg(F.max(F.struct("_at", "_block")).alias("_end"))
    plan = stored(plan.join(ends, "_source", "left"), "passes")

    planned = whole.join(broadcast_if_bounded(plan), "_source").withColumn("_block", block)
    place = F.struct(_order("_source", "_block", last, F.lit(seed)).alias("_at"), "_block")
    readings = F.sequence(F.lit(0), last + F.coalesce((place <= F.col("_end")).cast("int"), F.lit(0)) - 1)
    rows = planned.withColumn("tokens", F.greatest(words, F.lit(1)).cast("bigint")).withColumn("pass", F.explode(readings))
    share = 1 / F.col("_blocks")
    in_pass = _order("_source", "_block", "pass", F.lit(seed)) * (1 - share) + _order("_key", "pass", F.lit(seed)) * share
    position = (F.col("pass") + in_pass) / F.greatest(F.col("_passes"), F.col("pass") + 1)
    return rows.withColumn("position", position).drop("_source", "_key", "_passes", "_blocks", "_block", "_end")
