"""Deterministic, hash-based random sampling.

Each value is a hash of a seed, a salt and the row key. Results are therefore stable across row
order, partitioning and task retries, which `rand()` doesn't guarantee.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowguard.functions.literals import double_sql


class UniformSampler:
    """Generates independent uniform samples for rows identified by the `key` columns."""

    def __init__(self, seed: int, key: Sequence[str]):
        self._row_sql = ", ".join([f"{int(seed)}L", *(f"`{name}`" for name in key)])

    def uniform(self, salt: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Return a random double in [`low`, `high`)."""
        top_53_bits = f"shiftrightunsigned(xxhash64('{salt}', {self._row_sql}), 11)"
        return F.expr(
            f"{double_sql(low)} + {top_53_bits} * {double_sql((high - low) / 2**53)}"
        )

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Return a random integer in [`low`, `high`)."""
        return F.expr(
            f"{low}L + pmod(xxhash64('{salt}', {self._row_sql}), {high - low}L)"
        )

    def chance(self, salt: str, probability: float) -> Column:
        return self.uniform(salt) < probability
