"""Binary search as a column expression."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def search_sorted(value: Column, sorted_array: Column, max_size: int) -> Column:
    """Count the elements ``<= value`` in an ascending array of at most ``max_size`` elements."""

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    steps = [1 << power for power in reversed(range(max(max_size, 1).bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), advance)


def range_start(value: Column, starts: Sequence[int]) -> Column:
    """Return the largest element ``<= value`` in ``starts``, which must be sorted ascending."""
    # Send one JSON string to the JVM in a single call; the optimizer constant-folds it into an array literal.
    starts_array = F.from_json(F.lit(json.dumps(starts)), "array<bigint>")
    return F.get(starts_array, search_sorted(value, starts_array, len(starts)) - 1)
