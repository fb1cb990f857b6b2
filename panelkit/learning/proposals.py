"""Propose the next trials for many hyperparameter searches at once from their combined trial log."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.draws import derive_seed
from panelkit.learning.search import CANDIDATES
from panelkit.learning.spaces import Space
from panelkit.learning.surrogate import evidence, most_promising
from panelkit.operators.trial_logs import METRIC, SEARCH
from panelkit.runtime import materialize, union_by_name

# Above roughly this many trials, the surrogate's sufficient statistics are smaller than the raw trials.
_MAX_RAW_TRIALS = 1500
_WIDENING_FACTOR = 8
_METRIC_COLUMNS = ("best_metrica", "predicted", "predicted_sd", "expected_improvement")


def _summarize_trial_batches(log_df: DataFrame, space: Space) -> DataFrame:
    """Return one bounded-size row per batch and search: the raw trials, or sufficient statistics if there are many."""

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch_values = np.column_stack([space.coordinates(batch), batch[METRIC]])
            summaries = []
            for search_id, row_indices in batch.groupby(SEARCH).indices.items():
                trials = batch_values[row_indices]
                is_aggregated = len(row_indices) > _MAX_RAW_TRIALS
                matrix = (
                    evidence(trials[:, :-1], trials[:, -1]) if is_aggregated else trials
                )
                summaries.append(
                    (
                        search_id,
                        len(row_indices),
                        np.fmax.reduce(trials[:, -1]),
                        is_aggregated,
                        matrix.tobytes(),
                    )
                )
            yield pd.DataFrame(
                summaries, columns=[SEARCH, "trials", "best", "is_summed", "matrix"]
            )

    trials_df = log_df.select(SEARCH, *space.parameters, METRIC).sortWithinPartitions(
        SEARCH
    )
    return trials_df.mapInPandas(
        summarize,
        f"{SEARCH} bigint, trials int, best double, is_summed boolean, matrix binary",
    )


def _sums(part) -> np.ndarray:
    values = np.frombuffer(part.matrix)
    if part.is_summed:
        return values.reshape(math.isqrt(len(values)), -1)
    trials = values.reshape(part.trials, -1)
    return evidence(trials[:, :-1], trials[:, -1])


def propose_trials(log_df: DataFrame, space: Space, count: int, seed: int) -> DataFrame:
    """Return the ``count`` most promising untried configurations per search, best first. The log may be any size.

    Starts with twice as many candidates as needed, since some may have been tried already. Searches left with too few,
    as in a small discrete space, are retried with a larger shortlist until they have enough or run out of candidates.
    """
    if count < 1:
        raise ValueError("count must be at least 1")
    summaries_df = _summarize_trial_batches(log_df, space)
    top_k = 2 * count
    completed_dfs = []
    while True:
        proposals_df = materialize(
            _select_untried_candidates(summaries_df, log_df, space, top_k, seed).where(
                F.col("proposal_no") <= count
            )
        )
        completed_ids_df = proposals_df.where(F.col("proposal_no") == count).select(
            SEARCH
        )
        summaries_df = summaries_df.join(completed_ids_df, SEARCH, "left_anti")
        if top_k >= CANDIDATES or summaries_df.isEmpty():
            return union_by_name([*completed_dfs, proposals_df])
        completed_dfs.append(proposals_df.join(completed_ids_df, SEARCH, "left_semi"))
        top_k *= _WIDENING_FACTOR


def _select_untried_candidates(
    summaries_df: DataFrame, log_df: DataFrame, space: Space, top_k: int, seed: int
) -> DataFrame:
    """Select each search's ``top_k`` configurations, drop those already in its log and rank the rest, best first."""

    def propose(search_pdf: pd.DataFrame) -> pd.DataFrame:
        search_id = int(search_pdf[SEARCH].iloc[0])
        best_metric = search_pdf["best"].max()
        candidates = space.draw(
            CANDIDATES, derive_seed(seed, search_id, search_pdf["trials"].sum())
        )
        shortlist = most_promising(
            sum(map(_sums, search_pdf.itertuples())),
            best_metric,
            space.coordinates(candidates),
            top_k,
        )
        return shortlist.join(candidates).assign(
            **{
                SEARCH: search_id,
                "best_metrica": best_metric,
                "choice": range(len(shortlist)),
            }
        )

    schema = f"{SEARCH} bigint, choice int, {space.ddl}, " + ", ".join(
        f"{name} double" for name in _METRIC_COLUMNS
    )
    shortlist_df = summaries_df.groupBy(SEARCH).applyInPandas(propose, schema)
    untried_df = shortlist_df.join(log_df, [SEARCH, *space.parameters], "left_anti")
    ranked_df = untried_df.withColumn(
        "proposal_no", F.row_number().over(Window.partitionBy(SEARCH).orderBy("choice"))
    )
    return ranked_df.select(SEARCH, "proposal_no", *space.parameters, *_METRIC_COLUMNS)
