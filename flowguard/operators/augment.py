"""Data augmentation for connection records: perturb the features and preserve the label."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowguard.functions.costly import isolate_codegen
from flowguard.functions.draws import UniformSampler
from flowguard.functions.literals import lookup_by_index
from flowguard.functions.records import finite
from flowguard.operators.ordered import add_row_number
from flowguard.operators.unpivot import feature_name, unpivot
from flowguard.schema import CATEGORICAL, FIELDS, RATES, require_columns
from flowguard.sources.storage import materialize
from flowguard.tasks import shuffle_partition_count

# Perturbation limits for synthetic records.
JITTERED_COUNTERS = ("duration", "src_bytes", "dst_bytes", "count", "srv_count")
COUNTER_SCALE_RANGE = (0.9, 1.1)
RATE_NOISE_RANGE = (-0.05, 0.05)
CATEGORY_SWAP_PROBABILITY = 0.2
# This flood label is only valid if the connection count is at least the range's lower bound.
FLOOD_LABEL = "smurf"
FLOOD_COUNT_RANGE = (100, 500)

# Vocabularies up to this size are inlined in the query plan; larger ones are joined.
INLINE_VOCABULARY_BYTES = 1 << 20


def list_categories(records: DataFrame, order_by: str) -> DataFrame:
    """Return each categorical feature's distinct values, including null, with their frequencies.

    `category_no` numbers a feature's values from 1, by first appearance when sorted by `order_by`.
    """
    category_counts = (
        unpivot(records, CATEGORICAL, order_by)
        .groupBy("feature_no", "value")
        .agg(F.min(order_by).alias("first_seen"), F.count("*").alias("records"))
    )
    return add_row_number(
        category_counts, ["feature_no"], ["first_seen"], "category_no"
    ).select(
        feature_name(CATEGORICAL).alias("feature"),
        F.col("category_no").cast("int"),
        F.col("value").alias("category"),
        "records",
    )


def augment(
    records: DataFrame,
    key: Sequence[str],
    share: float = 0.5,
    seed: int = 0,
    categories_from: DataFrame | None = None,
) -> DataFrame:
    """Perturb each record with probability `share`, and flag perturbed records as `synthetic`.

    The `key` columns identify a row. Replacement categories are sampled uniformly from the distinct
    values in `categories_from`, which defaults to `records`. Missing numeric values stay missing,
    and the jittered counters are widened to bigint because they can overflow 32 bits.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"the synthetic share must lie in 0..1, got {share}")
    require_columns(records, [*key, *FIELDS], "the table to augment")
    draws = UniformSampler(seed, key)
    is_synthetic = F.col("synthetic")
    flagged = records.withColumn("synthetic", draws.chance("synthetic", share))
    swapped = _replace_categories(
        flagged, records if categories_from is None else categories_from, draws
    )
    perturbed = {name: _jitter_counter(name, draws) for name in JITTERED_COUNTERS}
    perturbed["count"] = _enforce_flood_count(perturbed["count"], draws)
    perturbed.update({name: _add_rate_noise(name, draws) for name in RATES})
    column_updates = {
        name: F.coalesce(F.when(is_synthetic, value), F.col(name))
        for name, value in perturbed.items()
    }
    column_updates["count"] = isolate_codegen(column_updates["count"])
    return swapped.withColumns(column_updates).select(*records.columns, "synthetic")


def _jitter_counter(name: str, draws: UniformSampler) -> Column:
    counter = F.col(name)
    factor = draws.uniform(name, *COUNTER_SCALE_RANGE)
    return F.when(counter < 0, 0).otherwise(F.floor(counter * factor))


def _add_rate_noise(name: str, draws: UniformSampler) -> Column:
    rate = F.col(name)
    clipped = F.least(
        F.greatest(rate + draws.uniform(name, *RATE_NOISE_RANGE), F.lit(0)), F.lit(1)
    )
    return F.when(finite(rate).isNotNull(), F.rint(clipped * 100) / 100)


def _enforce_flood_count(count: Column, draws: UniformSampler) -> Column:
    is_below_minimum = (F.col("label") == FLOOD_LABEL) & (count < FLOOD_COUNT_RANGE[0])
    return F.when(
        is_below_minimum, draws.integer("flood", *FLOOD_COUNT_RANGE)
    ).otherwise(count)


def _replace_categories(
    records: DataFrame, categories_from: DataFrame, draws: UniformSampler
) -> DataFrame:
    vocabulary = materialize(unpivot(categories_from, CATEGORICAL).distinct())
    total_bytes, *cardinalities = vocabulary.agg(
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0)) + 8),
        *(
            F.count_if(F.col("feature_no") == feature_no)
            for feature_no in range(len(CATEGORICAL))
        ),
    ).first()
    if total_bytes is None:
        return records
    sampled_indices = {
        f"_pick_{name}": F.when(
            F.col("synthetic")
            & draws.chance(f"swap {name}", CATEGORY_SWAP_PROBABILITY),
            draws.integer(name, 0, cardinality),
        )
        for name, cardinality in zip(CATEGORICAL, cardinalities)
    }
    look_up = (
        _look_up_inline if total_bytes <= INLINE_VOCABULARY_BYTES else _look_up_by_join
    )
    return look_up(records.withColumns(sampled_indices), vocabulary, draws).withColumns(
        {name: F.nvl2(f"_pick_{name}", f"_new_{name}", name) for name in CATEGORICAL}
    )


def _look_up_inline(
    records: DataFrame, vocabulary: DataFrame, draws: UniformSampler
) -> DataFrame:
    entries = vocabulary.agg(F.sort_array(F.collect_list(F.struct("*")))).first()[0]
    replacements = {}
    for feature_no, name in enumerate(CATEGORICAL):
        values = [entry.value for entry in entries if entry.feature_no == feature_no]
        replacements[f"_new_{name}"] = lookup_by_index(
            values, "string", F.col(f"_pick_{name}").cast("int")
        )
    return records.withColumns(replacements)


def _look_up_by_join(
    records: DataFrame, vocabulary: DataFrame, draws: UniformSampler
) -> DataFrame:
    indexed_vocabulary = materialize(
        add_row_number(vocabulary, ["feature_no"], ["value"], "place")
    )
    for feature_no, name in enumerate(CATEGORICAL):
        lookup = indexed_vocabulary.filter(F.col("feature_no") == feature_no)
        # A low-cardinality feature would skew the join, so replicate its lookup rows across salts.
        num_salts = math.ceil(
            shuffle_partition_count(records.sparkSession) / lookup.count()
        )
        lookup = lookup.select(
            F.explode(
                F.sequence(
                    (F.col("place") - 1) * num_salts, F.col("place") * num_salts - 1
                )
            ),
            "value",
        ).toDF("_entry", f"_new_{name}")
        salted_key = F.col(f"_pick_{name}") * num_salts + draws.integer(
            "salt", 0, num_salts
        )
        # Most rows keep their value. Give them random negative keys to avoid null-key skew.
        join_key = F.coalesce(salted_key, draws.integer("scatter", -(2**31), 0))
        records = (
            records.withColumn("_entry", join_key)
            .join(lookup, "_entry", "left")
            .drop("_entry")
        )
    return records
