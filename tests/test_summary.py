"""Tests that the single-pass training summary matches statistics computed in separate scans."""

import pytest

from flowguard.models.base import ModelError
from flowguard.models.categories import collect_categories, fit_categories
from flowguard.models.scaler import Scaler
from flowguard.models.summary import summarised
from flowguard.models.training import filter_trainable_records


def read_complete_connections(spark, folder):
    return filter_trainable_records(spark.read.parquet(f"{folder}/connections.parquet"))


def test_summary_matches_separately_fitted_scaler_and_categories(spark, odd_tables):
    complete_df = read_complete_connections(spark, odd_tables)
    scaler = Scaler.fit(complete_df)
    with summarised(complete_df) as summary:
        assert summary.records == complete_df.count()
        assert summary.scaler.means == pytest.approx(scaler.means)
        assert summary.scaler.stds == pytest.approx(scaler.stds)
        assert collect_categories(summary.category_counts) == fit_categories(
            complete_df
        )


def test_summary_rejects_empty_input(spark, empty_tables):
    with pytest.raises(ModelError), summarised(
        read_complete_connections(spark, empty_tables)
    ):
        pass
