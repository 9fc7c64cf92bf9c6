"""Binary search over sorted array columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from postharbor.functions.constants import constant_array


def count_matching_prefix(
    elements: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Count the elements that satisfy ``predicate`` by binary search. They must form a prefix of the array."""

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            predicate(F.get(elements, count + stride - 1)), count + stride
        ).otherwise(count)

    powers_of_two = constant_array(
        [1 << bit for bit in reversed(range(30))], "array<int>"
    )
    return F.aggregate(
        F.slice(powers_of_two, -F.length(F.bin(F.size(elements))), 30),
        F.lit(0),
        advance,
    )
