"""Array expressions for hot paths."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def build_transform_sql(
    array_sql: str, build_item_sql: Callable[[str], str], unroll_limit: int = 8
) -> str:
    """Build SQL for `transform(array, ...)` that supports code generation for short arrays.

    Spark generates no code for lambdas, which makes arithmetic in them about twenty times slower.
    The transform is therefore unrolled for arrays of up to `unroll_limit` items; their result is
    padded to that length with the value of the `build_item_sql` expression for null.
    """
    unrolled_sql = ", ".join(
        build_item_sql(f"get({array_sql}, {i})") for i in range(unroll_limit)
    )
    fallback_sql = f"transform({array_sql}, item -> {build_item_sql('item')})"
    return f"if(array_size({array_sql}) <= {unroll_limit}, array({unrolled_sql}), {fallback_sql})"


def search_sorted_right(bounds: Column, size: int, key: Column) -> Column:
    """Count the sorted `bounds` that are less than or equal to `key`, using binary search."""
    strides = F.array(*(F.lit(1 << bit) for bit in reversed(range(size.bit_length()))))

    def advance_index(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds, index + stride - 1) <= key, index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance_index)
