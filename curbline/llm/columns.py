"""Column expressions shared by several operators."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbline.functions.arrays import search_sorted_right

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, however often `body` uses it, even inside array functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def long_array_literal(values: Sequence[int]) -> Column:
    """Build an `array<bigint>` literal that is a single query plan node regardless of length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")


def range_index(key: Column, boundaries: Sequence[int]) -> Column:
    """Return the index of the range containing `key`, given sorted, inclusive lower boundaries."""
    return search_sorted_right(
        long_array_literal(boundaries), max(len(boundaries), 1), key
    )
