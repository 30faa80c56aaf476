"""Partitioning by class and class-balanced sampling."""

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowguard.functions.costly import prevent_filter_pushdown
from flowguard.functions.draws import UniformSampler
from flowguard.functions.records import is_attack, record_class
from flowguard.operators.ordered import add_row_number
from flowguard.operators.salting import salted_join
from flowguard.operators.search import bucketize
from flowguard.sources.storage import write_table
from flowguard.tasks import shuffle_partition_count

_COPIES_PER_CHUNK = 100


def split_classes(records: DataFrame, output: str) -> DataFrame:
    """Write the partitions `<output>/record_class=normal` and `=attack` in one pass."""
    return write_table(
        records.withColumn("record_class", record_class()), output, ["record_class"]
    )


def sample_balanced(
    records: DataFrame, key: str, size: int | None = None, seed: int = 0
) -> DataFrame:
    """Sample about `size` records with replacement, half normal and half attacks.

    Returns one row per draw, with `copy_no` numbering each record's copies from 1. `key` uniquely
    identifies a record, and `size` defaults to the record count. Poisson sampling determines each
    record's copy count independently, so the input needs no row numbering or shuffle.
    """
    num_normal, num_attacks = _class_sizes(records, size)
    size_per_class = (size or num_normal + num_attacks) / 2
    sampler = UniformSampler(seed, [key])
    with_counts = _with_poisson(
        records, "_if_normal", size_per_class / num_normal, sampler
    )
    with_counts = _with_poisson(
        with_counts, "_if_attack", size_per_class / num_attacks, sampler
    )
    num_copies = F.when(is_attack(), F.col("_if_attack")).otherwise(F.col("_if_normal"))
    sampled = with_counts.withColumn(
        "_copies", prevent_filter_pushdown(num_copies)
    ).filter(F.col("_copies") > 0)

    chunks = sampled.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), "_copies", F.lit(_COPIES_PER_CHUNK)))
    )
    if size_per_class / min(num_normal, num_attacks) > _COPIES_PER_CHUNK:
        # A few records make up half the sample; repartition before exploding them to avoid skew.
        chunks = chunks.repartition(
            shuffle_partition_count(records.sparkSession), key, "_first"
        )
    last_copy = F.least(F.col("_first") + _COPIES_PER_CHUNK - 1, "_copies")
    return chunks.select(
        *records.columns, F.explode(F.sequence("_first", last_copy)).alias("copy_no")
    )


def sample_sequence(
    records: DataFrame, key: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample exactly `size` records with replacement, numbered from 0 in `draw_no`.

    Each draw independently selects a class, then a record from that class.
    """
    num_normal, num_attacks = _class_sizes(records, size)
    sampler = UniformSampler(seed, ["draw_no"])
    is_attack_draw = sampler.chance("class", 0.5)
    row_number = F.when(is_attack_draw, sampler.integer("attack", 1, num_attacks + 1))
    draws = (
        records.sparkSession.range(size)
        .toDF("draw_no")
        .withColumns(
            {
                "_attack": is_attack_draw,
                "_place": row_number.otherwise(
                    sampler.integer("normal", 1, num_normal + 1)
                ),
            }
        )
    )
    numbered = add_row_number(
        records.withColumn("_attack", is_attack()), ["_attack"], [key], "_place"
    )
    return salted_join(draws, numbered, ["_attack", "_place"]).select(
        *records.columns, "draw_no"
    )


def _class_sizes(records: DataFrame, sample_size: int | None) -> tuple[int, int]:
    num_normal, num_attacks = records.agg(
        F.count_if(~is_attack()), F.count_if(is_attack())
    ).first()
    if not num_normal or not num_attacks:
        raise ValueError(
            f"both classes are needed, got {num_normal} normal and {num_attacks} attack"
        )
    if sample_size is not None and sample_size <= 0:
        raise ValueError(f"the sample size must be positive, got {sample_size}")
    return num_normal, num_attacks


def _with_poisson(
    df: DataFrame, output_col: str, mean: float, sampler: UniformSampler
) -> DataFrame:
    """Add a Poisson count by inverse transform sampling. The CDF table grows as sqrt(mean)."""
    half_width = 8 * math.sqrt(mean) + 15
    counts = range(max(0, int(mean - half_width)), int(mean + half_width))
    pmf = (math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in counts)
    cdf = list(itertools.accumulate(pmf))
    bucketed = bucketize(df, output_col, sampler.uniform("copies"), cdf, "double")
    return bucketed.withColumn(output_col, F.col(output_col) + counts.start)
