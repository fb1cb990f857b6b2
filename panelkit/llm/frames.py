"""DataFrame helpers shared by the corpus operators: text digests, column nesting, sampling and staging tables."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.columns import quoted
from panelkit.llm.batches import text_bytes
from panelkit.runtime import get_checkpoint_dir
from panelkit.sources import files

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_digest(text: Column | str = "text") -> Column:
    """Return the first 128 bits of the text's SHA-256 hash. Null is treated as an empty string."""
    return F.unhex(F.substring(F.sha2(text_bytes(text), 256), 1, 32))


def nest_columns(df: DataFrame, without: str | None = None) -> Column:
    """Nest the input columns in a ``row`` struct so that their names cannot collide with intermediate columns."""
    return F.struct(*(quoted(name) for name in df.columns if name != without)).alias(
        "row"
    )


def unnest_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the struct built by ``nest_columns`` and append ``extra_cols``, which replace fields of the same name."""
    field_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in field_names), *extra_cols
    )


def sample_by_id(df: DataFrame, key: str, num_rows: int, seed: int) -> DataFrame:
    """Sample up to ``num_rows`` rows with the lowest seeded hash of the unique ``key`` column, ordered by that hash.

    Most rows are filtered out first, so that each task does not send a full sample. ``df`` is scanned twice.
    """
    unit_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / 2**53
    return (
        df.where(unit_hash * df.count() < 2 * num_rows + 50)
        .orderBy(unit_hash, key)
        .limit(num_rows)
    )


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that writes a DataFrame to shared storage and reads it back, valid until the context exits.

    Like checkpoints, staged tables survive executor loss, but they are also compressed and support column pruning. A
    table's upstream shuffle files are cleaned up as soon as it is written.
    """
    with files.own_folder(
        spark, f"{get_checkpoint_dir(spark)}/panelkit/staging"
    ) as staging_dir:

        def stage(df: DataFrame) -> DataFrame:
            path = f"{staging_dir}/{uuid.uuid4().hex}"
            previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
            try:
                write_compact(df, path)
            finally:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
            return spark.read.schema(df.schema).parquet(path)

        yield stage


def write_compact(df: DataFrame, path: str, compression: str = "zstd") -> None:
    """Write a new Parquet directory tuned for high-cardinality, possibly large values, with small row groups."""
    options = {
        "parquet.enable.dictionary": False,
        "parquet.block.size": 16 << 20,
        "parquet.page.size.row.check.min": 4,
        "parquet.compression.codec.zstd.level": 1,
    }
    df.write.options(**options).parquet(path, compression=compression)
