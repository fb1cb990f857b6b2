"""Feature engineering in plain Spark SQL, with macros and per-column expression templates."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

MACROS = {
    "null_safe_sum(a DOUBLE, b DOUBLE)": "coalesce(a, 0) + coalesce(b, 0)",
    "safe_ratio(a DOUBLE, b DOUBLE)": "try_divide(a, b)",
}


def register_macro(spark: SparkSession, signature: str, body: str) -> None:
    """Register a temporary SQL function for this session. Spark inlines it, so it has no runtime overhead."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def expand_column_template(template: str, columns: Iterable[str]) -> str:
    """Build a select list by substituting each column for ``{column}`` in ``template``."""
    return ", ".join(template.format(column=column) for column in columns)


def run_template(
    spark: SparkSession, template: str, **bindings: DataFrame | str
) -> DataFrame:
    """Run a SQL template, binding each ``{name}`` to a DataFrame or SQL fragment. ``MACROS`` are registered first."""
    for signature, body in MACROS.items():
        register_macro(spark, signature, body)
    tables = {
        name: value for name, value in bindings.items() if isinstance(value, DataFrame)
    }
    for name in bindings.keys() - tables.keys():
        template = template.replace(f"{{{name}}}", bindings[name])
    return spark.sql(template, **tables)
