"""Exact integer arithmetic on counts and row positions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without casting to double, which loses precision on large counts."""
    return F.call_function("div", dividend.cast("long"), F.lit(divisor).cast("long"))


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide a non-negative count by ``divisor``, rounding up."""
    return int_div(dividend + (divisor - 1), divisor)


def tile(position: Column, num_rows: Column, num_tiles: Column | int) -> Column:
    """Compute SQL ``ntile`` from a 1-based row position. Tile sizes differ by at most one, with larger tiles first."""
    size = int_div(num_rows, num_tiles)
    remainder = num_rows % num_tiles
    row_idx = position - 1
    in_larger_tile = row_idx < remainder * (size + 1)
    tile_idx = F.when(in_larger_tile, int_div(row_idx, size + 1)).otherwise(
        int_div(row_idx - remainder, size)
    )
    return (tile_idx + 1).cast("int")
