"""Noise features ("canaries"). They carry no signal, so a model that uses one is overfitting."""

import math
import random
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.columns import double_array
from panelkit.functions.draws import derive_seed, uniform
from panelkit.operators.ordering import with_position
from panelkit.schema import CUSTOMER, KEYS, MONTH

CANARY_PREFIX = "canarito"


def with_uniform_canaries(
    df: DataFrame, count: int, seed: int, prefix: str = CANARY_PREFIX
) -> DataFrame:
    """Add ``<prefix>_1`` to ``<prefix>_<count>``: independent uniform values in [0, 1), determined by key and seed."""
    names = [f"{prefix}_{i}" for i in range(1, count + 1)]
    return df.withColumns({name: uniform(derive_seed(seed, name)) for name in names})


def sample_features(features: Sequence[str], fraction: float, seed: int) -> list[str]:
    """Return a seeded random ``fraction`` of the features, rounded up, in their original order."""
    sampled = set(
        random.Random(seed).sample(list(features), math.ceil(fraction * len(features)))
    )
    return [name for name in features if name in sampled]


def donors(panel: DataFrame, features: Sequence[str], seed: int) -> DataFrame:
    """Pair each row with a donor row by a uniform random permutation; ``canaries`` holds the donor's ``features``."""
    recipients = with_position(panel.select(*KEYS), KEYS).drop("n_rows")
    donor_values = panel.select(*KEYS, double_array(features).alias("canaries"))
    shuffled = with_position(
        donor_values, [uniform(derive_seed(seed, "donors")), *KEYS]
    ).select(
        "position",
        F.col(CUSTOMER).alias("donor_cliente"),
        F.col(MONTH).alias("donor_mes"),
        "canaries",
    )
    return recipients.join(shuffled, "position").drop("position")


def with_permuted_canaries(
    df: DataFrame, panel: DataFrame, features: Sequence[str], seed: int
) -> DataFrame:
    """Add noise columns with realistic distributions by copying ``features`` from each row's donor in ``panel``."""
    canary_exprs = [
        f"canaries[{index}] AS {CANARY_PREFIX}_{index + 1}"
        for index in range(len(features))
    ]
    return df.join(
        donors(panel, features, seed).selectExpr(*KEYS, *canary_exprs), list(KEYS)
    )


def shuffle_each_column(df: DataFrame, columns: Sequence[str], seed: int) -> DataFrame:
    """Permute each column independently, preserving its values and the row count. Rows are numbered by ``position``."""
    cells = df.select(
        *KEYS, F.posexplode(double_array(columns)).alias("column_no", "value")
    )
    sort_key = uniform(derive_seed(seed, "columns"), "column_no")
    shuffled = with_position(
        cells.withColumn("draw", sort_key), ["draw", *KEYS], ["column_no"]
    )
    rows = shuffled.groupBy("position").agg(
        F.sort_array(F.collect_list(F.struct("column_no", "value"))).alias("row")
    )
    return rows.select(
        "position",
        *(
            F.col("row")[index]["value"].alias(name)
            for index, name in enumerate(columns)
        ),
    )
