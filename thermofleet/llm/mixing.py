"""Mix corpus sources to target weights by upsampling and downsampling their documents.

Uses only built-in DataFrame functions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermofleet.llm import frames
from thermofleet.session import materialize_lookup, materialize


def source_targets(
    documents: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget: float = 1.0,
    max_rate: float = 2.0,
) -> DataFrame:
    """Return `source_size` (in words), `weight`, `target` size and sampling `rate` per `source`.

    `budget` times the total word count is allocated to sources in proportion to their weights.
    Each target is capped at `max_rate` times the source's size, and the excess is redistributed
    until no target exceeds its cap.

    If `weights` is a mapping, unlisted sources get weight zero. If it is a sequence, it is cycled
    over the sources sorted by name. Null is treated as a regular source and sorts last. A source
    with no words has rate zero.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(*values, budget, max_rate) < 0:
        raise ValueError(
            "There must be weights, and no weight, budget or rate may be negative."
        )
    sizes = materialize(
        documents.groupBy("source").agg(F.sum(_word_count()).alias("source_size"))
    )
    sources = materialize(_assign_weights(sizes, weights))
    cap = F.col("source_size") * float(max_rate)
    target = F.least(cap, F.col("weight") * _words_per_weight(sources, cap, budget))
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return sources.withColumns({"target": target, "rate": rate})


def plan_copies(documents: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Compute the number of copies of each document in the mixed corpus.

    The count is the integer part of the source's rate, plus one with probability equal to the
    fractional part. Sampling hashes the seed and the id (or the text if the id is null), so reruns
    are deterministic and duplicate rows get the same count. Null text has size zero, and sources
    without a target get no copies.

    Returns:
        The documents with `size`, `copies`, and their source's `source_size`, `target` and `rate`.
    """
    target_col = frames.temp_column_name()
    lookup = materialize_lookup(targets.select(F.struct("*").alias(target_col)))
    target = F.col(target_col)
    key = F.struct(
        F.col("doc_id"), F.when(F.col("doc_id").isNull(), F.col("text").cast("string"))
    )
    random_col = frames.temp_column_name()
    rate = F.coalesce(target["rate"], F.lit(0.0))
    copies = F.floor(rate) + (F.col(random_col) < rate - F.floor(rate)).cast("long")
    return (
        documents.withColumns(
            {"size": _word_count(), random_col: frames.deterministic_uniform(seed, key)}
        )
        .join(lookup, F.col("source").eqNullSafe(target["source"]), "left")
        .withColumns({name: target[name] for name in ("source_size", "target", "rate")})
        .withColumn("copies", copies)
        .drop(target_col, random_col)
    )


def mix(documents: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each document according to `plan_copies`, adding a zero-based `copy` index."""
    row_col = frames.temp_column_name()
    packed = documents.select("doc_id", "source", "text", F.struct("*").alias(row_col))
    sampled = plan_copies(packed, targets, seed).where("copies > 0")
    copy_col = frames.temp_column_name()
    copies = sampled.select(
        f"{row_col}.*", F.explode(F.expr("sequence(0, copies - 1)")).alias(copy_col)
    )
    return copies.withColumn("copy", F.col(copy_col)).drop(copy_col)


def _word_count() -> Column:
    n_words = F.regexp_count(F.col("text").cast("string"), F.lit(r"\S+"))
    return F.coalesce(n_words, F.lit(0)).cast("long")


def _assign_weights(sizes: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        named_weights = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        weight_map = F.map_from_arrays(
            F.lit(list(named_weights)), F.lit(list(named_weights.values()))
        )
        weight = F.try_element_at(
            weight_map.cast("map<string,double>"), F.col("source").cast("string")
        )
        weight = F.nvl2("source", weight, F.lit(weights.get(None)))
        return sizes.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    weight_array = F.lit([float(weight) for weight in weights])
    weight = weight_array[(F.col("position") % len(weights)).cast("int")]
    indexed = frames.with_position(sizes, F.asc_nulls_last("source"))
    return indexed.withColumn("weight", weight).drop("position")


def _words_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Compute the words allocated per unit of weight, iterating until no more sources are capped."""
    allocation = 0.0
    while True:
        is_capped = F.col("weight") * allocation >= cap
        remaining = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        new_allocation = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if new_allocation is None or new_allocation <= allocation:
            return allocation
        allocation = new_allocation
