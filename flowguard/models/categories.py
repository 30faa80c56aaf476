"""Categorical feature vocabularies, used to build a model's terms."""

from collections.abc import Mapping, Sequence
from itertools import chain, zip_longest

from pyspark.sql import DataFrame

from flowguard.models.base import collect_parameters
from flowguard.models.matrices import BIAS
from flowguard.operators.unpivot import unpivot
from flowguard.schema import CATEGORICAL, NUMBER_INPUTS

Categories = Mapping[str, Sequence[str]]


def category_counts(records: DataFrame) -> DataFrame:
    """Count non-null categorical values, grouped by `feature_no` and `value`."""
    return unpivot(records, CATEGORICAL).dropna().groupBy("feature_no", "value").count()


def fit_categories(records: DataFrame) -> Categories:
    """Return the distinct non-null values of each categorical feature, most frequent first."""
    return collect_categories(category_counts(records))


def collect_categories(counts: DataFrame) -> Categories:
    rows = collect_parameters(counts, "the list of categories")
    rows.sort(key=lambda row: (-row["count"], row.value))
    return {
        name: [row.value for row in rows if row.feature_no == feature_no]
        for feature_no, name in enumerate(CATEGORICAL)
    }


def model_terms(categories: Categories) -> list[str]:
    """List the bias, numeric features, then terms like 'service=http' in frequency-rank order."""
    per_feature = (
        [f"{name}={value}" for value in values] for name, values in categories.items()
    )
    return [
        BIAS,
        *NUMBER_INPUTS,
        *filter(None, chain.from_iterable(zip_longest(*per_feature))),
    ]
