"""Binary search in a short sorted list, as generated code."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowguard.functions.literals import lookup_by_index


def bucketize(
    rows: DataFrame, name: str, value: Column, cuts: Sequence, cut_type: str
) -> DataFrame:
    """Add the column `name`: how many of the ascending `cuts` are smaller than `value`.

    Each step settles one bit of the answer and carries only the cuts it can be asked about, so
    the plan holds every cut once and a row makes log2(cuts) comparisons.
    """
    rows = rows.withColumn(name, F.lit(0))
    for bit in reversed(range(len(cuts).bit_length())):
        step = 1 << bit
        middle = lookup_by_index(cuts[step - 1 :: 2 * step], cut_type, name)
        rows = rows.withColumn(
            name, 2 * F.col(name) + F.when(middle < value, 1).otherwise(0)
        )
    return rows
