"""Salted joins for skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.runtime import get_shuffle_partitions


def look_up(
    df: DataFrame, lookup_df: DataFrame, join_key: str, spread_by: Column | str
) -> DataFrame:
    """Left-join ``lookup_df``, which must be unique on ``join_key``, to ``df``, which may be skewed on that key.

    Rows are salted by ``spread_by``, and each lookup row is replicated only for the salts that occur with its key.
    ``df`` is read twice, so it should be materialized or cheap to recompute.
    """
    salted_df = df.withColumn(
        "_salt",
        F.pmod(F.xxhash64(spread_by), F.lit(get_shuffle_partitions(df.sparkSession))),
    )
    salted_lookup_df = (
        salted_df.select(join_key, "_salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(salted_lookup_df, [join_key, "_salt"], "left").drop("_salt")
