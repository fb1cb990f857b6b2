"""Batch and streaming I/O for tables stored as Parquet or delimited text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelkit.functions.columns import finite_or_null_sql, with_expressions
from panelkit.schema import TABLE_SCHEMAS
from panelkit.sources import files

_SUFFIXES = (".parquet", ".csv", ".csv.gz", ".tsv", ".tsv.gz")


def _infer_separator(path: str) -> str:
    return "\t" if path.removesuffix(".gz").endswith(".tsv") else ","


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    null_value: str = "",
) -> DataFrame:
    """Read CSV or TSV (by file extension) with a header row, optionally gzipped. NaN and infinities become null.

    With a schema, the read fails on a mismatched header or a malformed value.
    Without one, the schema is inferred, which costs an extra pass over the files.
    """
    reader = spark.read.options(
        header=True, sep=_infer_separator(path), nullValue=null_value
    )
    df = reader.csv(
        path,
        schema=schema,
        inferSchema=schema is None,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return with_expressions(
        df,
        {
            name: finite_or_null_sql(name)
            for name, dtype in df.dtypes
            if dtype == "double"
        },
    )


def write_delimited(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "error",
    gzipped: bool = False,
) -> None:
    """Write CSV or TSV with a header row, writing nulls as empty fields.

    The file extension determines the delimiter and compression. Set ``gzipped`` to compress regardless of extension.
    """
    compression = "gzip" if gzipped or path.endswith(".gz") else "none"
    df.write.partitionBy(*partition_by).option("partitionOverwriteMode", "static").csv(
        path,
        mode=mode,
        header=True,
        sep=_infer_separator(path),
        compression=compression,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``data_dir``. It may be a file or a directory in any supported format."""
    for suffix in _SUFFIXES:
        path = f"{data_dir}/{name}{suffix}"
        if files.exists(spark, path):
            if suffix == ".parquet":
                return spark.read.parquet(path)
            return read_delimited(spark, path, TABLE_SCHEMAS.get(name))
    raise FileNotFoundError(
        f"{data_dir} has no table {name} with a suffix among {', '.join(_SUFFIXES)}"
    )


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw panel, which has one row per customer and month."""
    return read_table(spark, data_dir, "customer_months")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet table ``name`` as a file stream, using its declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{data_dir}/{name}.parquet"
    # The file stream source requires a directory or a glob, so pass a single file as a glob that matches only it.
    return reader.parquet(
        path if files.is_folder(spark, path) else f"{data_dir}/{{{name}.parquet}}"
    )
