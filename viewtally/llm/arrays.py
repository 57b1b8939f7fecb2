"""Helpers for building Column expressions over arrays."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, avoiding per-element re-evaluation in Spark lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(
    array_col: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum or maximum.

    The stride doubles on each pass, giving O(n log n) work instead of the O(n^2) cost of
    repeatedly appending to an array.
    """

    def scan_step(values: Column, stride: Column) -> Column:
        return F.transform(
            values,
            lambda value, i: F.when(
                i >= stride, combine(values[i - stride], value)
            ).otherwise(value),
        )

    def scan(values: Column) -> Column:
        passes = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
        )
        strides = F.transform(
            passes, lambda pass_index: F.pow(2, pass_index).cast("int")
        )
        return F.aggregate(strides, values, scan_step)

    return let(array_col, scan)


def typed_literal(value: object, schema: str) -> Column:
    """Convert nested lists and dictionaries to a single literal with the given schema."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")
