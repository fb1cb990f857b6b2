"""Resample sources to target mixture weights with a cap on epochs per source, using only native Spark SQL.

Sizes are measured in words. A null source is treated like any other source.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.draws import DEFAULT_SEED
from panelkit.llm.frames import nest_columns, unnest_columns
from panelkit.llm.words import word_count
from panelkit.operators.joins import look_up
from panelkit.operators.ordering import with_running_aggregates
from panelkit.runtime import MAX_BROADCAST_ROWS, materialize


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for a data mixture whose target size is ``budget`` times the word count of the corpus.

    ``weights`` has ``source`` and ``weight`` columns. Sources without a positive weight are excluded, and duplicate
    entries for a source are summed.
    """

    weights: DataFrame
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = DEFAULT_SEED


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    order_by = [F.col("source").asc_nulls_last()]
    ranked = with_running_aggregates(
        docs.select("source").distinct(), order_by, sums={"rank": F.lit(1)}
    )
    weight = F.lit([float(weight) for weight in cycle])[
        ((F.col("rank") - 1) % len(cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute how many copies of each document to include in the mixture.

    Returns one row per document with ``doc_id``, ``source``, ``size``, its source's ``source_size`` and ``target``, and
    ``copies``.

    Each document gets one copy per full epoch of its source. The remainder of the target is filled in a seeded random
    order, so each source ends up within half a document of its target. Rows with the same id and text share a sampling
    hash and are sampled as one document of their combined size. Null texts have size 0, and null ids are allowed.
    If the budget exceeds the sum of the caps, every weighted source gets its cap. Texts are never truncated, other
    columns are ignored, and empty input gives empty output.
    """
    doc_sizes = _sizes(docs, config)
    plan = _with_copy_counts(doc_sizes, _compute_quotas(doc_sizes, config))
    return plan.select(
        "doc_id", "origin.source", "size", "source_size", "target", "copies"
    )


def mix_sources(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return the documents with all their columns, each repeated according to its ``copies`` in ``plan_mix``.

    Only sizes are shuffled, since a document's copy count depends only on its sampling hash and its source's quota.
    """
    keyed_docs = docs.select(_source_key(), _draw(config), nest_columns(docs))
    plan = _with_copy_counts(keyed_docs, _compute_quotas(_sizes(docs, config), config))
    return unnest_columns(
        plan.select("row", F.explode(F.array_repeat(F.lit(0), "copies")))
    )


def _source_key() -> Column:
    # Wrap the source in a struct to make the join key null-safe: structs with null fields still compare equal.
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _draw(config: MixtureConfig) -> Column:
    return F.xxhash64(F.lit(config.seed), "doc_id", "text").alias("draw")


def _sizes(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    return materialize(
        docs.select("doc_id", _source_key(), word_count().alias("size"), _draw(config))
    )


def _allocate_targets(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add ``target`` by water-filling: clamp sources to their cap and redistribute the excess until convergence."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(config.max_epochs)
    level, prev_num_clamped = 0.0, None
    while True:
        is_clamped = weight * level >= cap
        num_clamped, remaining_words, remaining_weight = sources.agg(
            F.count_if(is_clamped),
            F.sum("source_size") * config.budget
            - F.sum(F.when(is_clamped, cap).otherwise(0)),
            F.sum(F.when(~is_clamped, weight)),
        ).first()
        if num_clamped == prev_num_clamped or not remaining_weight:
            return sources.withColumn("target", F.least(weight * level, cap))
        level = max(level, remaining_words / remaining_weight)
        prev_num_clamped = num_clamped


def _compute_quotas(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's ``target``, full ``epochs`` and ``last_draw``, the highest hash that gets an extra copy."""
    weights = config.weights.where(F.nanvl("weight", F.lit(0)) > 0)
    weights = weights.groupBy(_source_key()).agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    sources = (
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "origin", "left")
    )
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = _allocate_targets(
        materialize(sources.fillna(0, "weight")), config
    ).withColumn("epochs", epochs)

    sizes_by_hash = doc_sizes.groupBy("origin", "draw").agg(F.sum("size").alias("size"))
    running_totals = _join_on_source(
        with_running_aggregates(
            sizes_by_hash, ["draw"], ["origin"], sums={"through": F.col("size")}
        ),
        targets,
    )
    sampled = running_totals.where("through - size / 2 < target - epochs * source_size")
    return materialize(
        targets.join(
            sampled.groupBy("origin").agg(F.max("draw").alias("last_draw")),
            "origin",
            "left",
        )
    )


def _join_on_source(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), "origin")
    return look_up(df, lookup_df, "origin", spread_by="draw")


def _with_copy_counts(df: DataFrame, quotas: DataFrame) -> DataFrame:
    return _join_on_source(df, quotas).withColumn(
        "copies", F.expr("int(epochs) + if(draw <= last_draw, 1, 0)")
    )
