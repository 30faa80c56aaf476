"""Test the physical plan properties that job performance on large inputs depends on."""

import pytest
from pyspark.sql import functions as F

from flowguard.functions.times import utc_day
from flowguard.operators.archive import compact_logs, compute_daily_verdicts
from flowguard.operators.delivery import logs_without_verdict
from flowguard.operators.messages import decode_logs
from flowguard.operators.ordered import add_row_number
from flowguard.operators.prefilter import bloom_might_contain
from flowguard.plans import evaluation, fleet
from flowguard.sources.dataset import Dataset
from flowguard.sources.topics import FolderTopic
from flowguard.streaming.landing import validate_logs
from flowguard.streaming.scoring import score_log_messages
from tests.rows import random_detectors

LINEAR, NETWORK = random_detectors()


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def messages(spark, odd_tables):
    return FolderTopic(spark, Dataset(spark, odd_tables).path("log_messages")).read()


@pytest.fixture
def logs(spark, odd_tables):
    """Load the archive with automatic broadcast joins disabled, as if every table were large."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return Dataset(session, odd_tables).logs()


def test_scoring_parses_json_once_without_shuffling(messages, plan_of):
    plan = plan_of(score_log_messages(messages, NETWORK))
    assert (
        plan.count("from_json(StructField(timestamp"),
        plan.count("ArrowEvalPython"),
    ) == (1, 1)
    assert "Exchange" not in plan


def test_linear_model_uses_no_python_udfs(messages, plan_of):
    assert "Python" not in plan_of(score_log_messages(messages, LINEAR))


def test_filter_on_margin_does_not_rerun_model(messages, plan_of):
    plan = plan_of(
        NETWORK.with_margin(decode_logs(messages)).filter("margin BETWEEN 0 AND 1")
    )
    assert (
        plan.count("from_json(StructField(timestamp"),
        plan.count("ArrowEvalPython"),
    ) == (1, 1)


def test_filter_on_reason_does_not_reparse_json(messages, plan_of):
    plan = plan_of(validate_logs(messages).filter("reason = 'incomplete'"))
    assert plan.count("from_json(StructField(timestamp") == 1


def test_add_row_number_shuffles_input_once(spark, plan_of):
    df = spark.range(1_000).withColumn("key", F.col("id") % 3)
    plan = plan_of(add_row_number(df, ["key"], ["id"], "place"))
    streamed_side, _ = plan.split("BroadcastExchange")
    assert streamed_side.count("Exchange") == 1
    assert "SinglePartition" not in plan


def test_delivery_audit_prunes_features_column(spark, odd_tables, plan_of):
    assert "features" not in plan_of(fleet.delivery_audit(spark, odd_tables))


@pytest.mark.parametrize(
    "query", [evaluation.compare_stored_models, evaluation.score_calibration]
)
def test_both_models_share_one_scan(spark, odd_tables, plan_of, query):
    plan = plan_of(query(spark, odd_tables))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_backfill_prefilters_archive_before_shuffling_full_rows(logs, plan_of):
    plan = plan_of(logs_without_verdict(logs, logs.filter("log_id % 10 > 0")))
    plan_before_subquery, _ = plan.split("Subquery", 1)
    assert "Filter" in plan_before_subquery.rsplit("Exchange", 1)[1]
    assert "FileScan" not in plan_before_subquery and "SortAggregate" not in plan


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = spark.range(100_000).filter(
        bloom_might_contain(F.col("id"), spark.range(0, 100_000, 20))
    )
    assert filtered_df.filter("id % 20 = 0").count() == 5_000
    assert filtered_df.count() < 6_000


def test_compaction_shuffles_unskewed_rows_once(logs, plan_of):
    assert plan_of(compact_logs(logs)).count("Exchange") == 1


def test_rescoring_partitions_by_day_without_sorting(logs, plan_of):
    dated_df = logs.withColumn("arrival_day", utc_day("arrived_at"))
    plan = plan_of(
        compute_daily_verdicts(
            dated_df, NETWORK, ["arrival_day", "device_id", "status"]
        )
    )
    assert "Sort" not in plan and "hashpartitioning(arrival_day" in plan


def test_explanations_use_no_python_udfs(spark, odd_tables, plan_of):
    assert "Python" not in plan_of(evaluation.explain_detections(spark, odd_tables))
