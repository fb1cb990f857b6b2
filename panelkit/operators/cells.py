"""Unpivot wide tables to long format, one row per cell, so that a single aggregation covers every column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.columns import double_array, quoted
from panelkit.runtime import union_by_name

_COLUMNS_PER_SCAN = 20
_TEXT_SUFFIXES = (".csv", ".tsv", ".gz")


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per cell: ``id_columns``, ``column_no`` (an index into ``columns``) and a double ``value``.

    Columns are scanned in small batches. This reads no extra data from columnar files and keeps each scan narrow
    enough for whole-stage code generation. Text files are parsed once. Materialize expensive inputs first.
    """
    is_text_source = not df.isStreaming and any(
        path.endswith(_TEXT_SUFFIXES) for path in df.inputFiles()[:1]
    )
    batch_size = max(len(columns), 1) if is_text_source else _COLUMNS_PER_SCAN

    def unpivot_batch(start: int) -> DataFrame:
        cells = df.select(
            *id_columns, F.posexplode(double_array(columns[start : start + batch_size]))
        )
        return cells.selectExpr(
            *map(quoted, id_columns), f"pos + {start} AS column_no", "col AS value"
        )

    return union_by_name(
        unpivot_batch(start) for start in range(0, max(len(columns), 1), batch_size)
    )


def get_text_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the subset of ``columns`` with string type."""
    dtypes = dict(df.dtypes)
    return [name for name in columns if dtypes[name] == "string"]


def unpivot_text(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot text columns like ``unpivot_numeric``, but with a string ``value``."""
    values = F.array(*map(quoted, columns)).cast("array<string>")
    return df.select(*id_columns, F.posexplode(values).alias("column_no", "value"))


def column_name(columns: Sequence[str]) -> Column:
    """Return an expression that maps ``column_no`` to its column name."""
    return F.expr(
        f"CAST(array({', '.join(map(repr, columns))}) AS array<string>)[column_no]"
    )


def build_column_index(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """Return one row per column, so that reports can include columns that have no cells."""
    return spark.range(len(columns), numPartitions=1).select(
        F.col("id").cast("int").alias("column_no")
    )


def with_bin(cells: DataFrame, max_edges: int, ties_go_up: bool) -> DataFrame:
    """Add ``bin_no``: the number of the row's ascending ``edges`` below ``value``, including ties if ``ties_go_up``.

    Uses a binary search unrolled into SQL expressions. Null values go to bin 0.
    """
    binned = cells.withColumn("bin_no", F.lit(0))
    comparison_op = ">=" if ties_go_up else ">"
    for step in (2**power for power in reversed(range(max_edges.bit_length()))):
        increment = (
            f"if(value {comparison_op} get(edges, bin_no + {step - 1}), {step}, 0)"
        )
        binned = binned.withColumn("bin_no", F.expr(f"bin_no + {increment}"))
    return binned
