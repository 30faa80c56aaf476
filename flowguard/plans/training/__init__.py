"""Jobs that fit models on the training records, save them and use them for scoring.

Saved artifacts persist beyond the Spark application only if the query is given an `output` folder.
"""

from pyspark.sql import DataFrame, SparkSession

from flowguard.models.clustering import cluster_records
from flowguard.models.detectors import LinearDetector, NetworkDetector
from flowguard.models.novelty import NoveltyModel
from flowguard.models.promotion import promote_if_better
from flowguard.models.registry import FitResult, ModelRegistry
from flowguard.models.traffic_kinds import TrafficClassifier
from flowguard.models.training import (
    sample_balanced_training_set,
    fit_linear,
    fit_network,
)
from flowguard.models.tuning import cross_validate
from flowguard.operators.archive import deduplicate_logs
from flowguard.operators.scoring import score_records, with_probability
from flowguard.operators.signatures import mine_signatures
from flowguard.plans.scoring import score_whole_stream
from flowguard.sources.dataset import Dataset
from flowguard.sources.storage import create_scratch_folder
from flowguard.streaming.retraining import DailyRetraining
from flowguard.streaming.runs import StreamRun, await_termination
from flowguard.tasks import spread


def train_and_deploy_detector(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and reload a detector, then use it to score the log stream.

    This runs end to end, from labelled records to live verdicts, and returns one row per message.
    The stream is not used for training.
    """
    dataset = Dataset(spark, folder)
    registry = _fit_and_register(spark, fit_linear(dataset.connections()))
    return with_probability(score_whole_stream(dataset, registry)).select(
        "log_offset",
        "device_id",
        "timestamp",
        "original_label",
        "attack_probability",
        "status",
    )


def fit_linear_detector(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a logistic regression to convergence and return the saved weights.

    Returns one row per term, including a term for every category in the complete records. The
    table and its scaler are ready to deploy.
    """
    records = Dataset(spark, folder).connections()
    fit = fit_linear(records, penalty=0.01, tolerance=1e-8)
    return spark.read.parquet(
        f"{_fit_and_register(spark, fit).folder(0)}/{LinearDetector.table}"
    )


def train_neural_detector(spark: SparkSession, folder: str) -> DataFrame:
    """Train a neural network and use it to score the archive.

    The model is a drop-in replacement for the existing network. Returns one row per log, scored by
    the saved and reloaded model.
    """
    dataset = Dataset(spark, folder)
    return _score_archive(dataset, fit_network(dataset.connections()))


def train_on_balanced_augmented(spark: SparkSession, folder: str) -> DataFrame:
    """Train a detector on a class-balanced, augmented sample and use it to score the archive.

    Half of the sample is perturbed, matching the distribution that the publisher sends. The
    archive itself is not perturbed.
    """
    dataset = Dataset(spark, folder)
    training_set = sample_balanced_training_set(dataset.connections(), "record_id")
    return _score_archive(dataset, fit_linear(training_set))


def tune_detector(spark: SparkSession, folder: str) -> DataFrame:
    """Return out-of-fold predictions for the best hyperparameters in five-fold cross-validation.

    Each complete record has one row, predicted by a model that was not trained on it, so the
    results measure out-of-sample performance.
    """
    work_dir = create_scratch_folder(spark, "tuning")
    registry = ModelRegistry(spark, f"{work_dir}/models")
    records = spread(Dataset(spark, folder).connections(), min_gain=2)
    return cross_validate(records, "record_id", registry, f"{work_dir}/scores")


def classify_attack_types(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict the most likely traffic type for every archived log.

    Attack types such as floods and scans need different responses. Logs with a missing numeric
    value get no prediction.
    """
    dataset = Dataset(spark, folder)
    model_path = output or create_scratch_folder(spark, "classifier")
    TrafficClassifier.fit(dataset.connections()).save(spark, model_path)
    classified = TrafficClassifier.load(spark, model_path).classify(dataset.logs())
    return deduplicate_logs(classified, "label", "predicted_label", "confidence")


def novelty_scores(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute a novelty score for every archived log, relative to the normal training records.

    The model is not trained on attacks, so it can detect attack types that have no label yet.
    About 5% of normal training records exceed the `threshold`.
    """
    dataset = Dataset(spark, folder)
    model_path = output or create_scratch_folder(spark, "novelty")
    NoveltyModel.fit(dataset.connections()).save(spark, model_path)
    scored = NoveltyModel.load(spark, model_path).score(dataset.logs())
    return deduplicate_logs(scored, "label", "novelty", "threshold", "unusual")


def cluster_traffic(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Group the training records into eight clusters using only their rate features.

    Returns one row per complete record. A label that spans several clusters covers several
    behaviours, and a large `distance` indicates an outlier.
    """
    centroids_path = f"{output or create_scratch_folder(spark, 'clusters')}/means"
    records = spread(Dataset(spark, folder).connections(), min_gain=2)
    clustered = cluster_records(records, centroids_path)
    return clustered.select("record_id", "label", "cluster_no", "distance")


def retrain_daily_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Score the log stream with a detector that is retrained daily on previous days' data.

    New attack types are learned a day after they are first labelled. `model_version` identifies
    the model that produced each verdict.
    """
    dataset = Dataset(spark, folder)
    work_dir = create_scratch_folder(spark, "retraining")
    job = DailyRetraining(spark, work_dir, dataset.connections())
    await_termination(job.start(dataset.log_topic(), StreamRun(f"{work_dir}/progress")))
    return job.read().drop("device_id", "timestamp")


def promote_better_detector(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compare the saved network with a newly trained challenger on the last three days of logs.

    The challenger is trained on the records and older logs. It is `promoted` to the deployed
    version only if it has better recall across the two classes. The previous version remains
    available for rollback.
    """
    dataset = Dataset(spark, folder)
    registry = ModelRegistry(spark, output or create_scratch_folder(spark, "models"))
    if not registry.versions():
        registry.deploy(NetworkDetector.load(spark, folder))
    return promote_if_better(dataset.connections(), dataset.logs(), registry)


def mine_attack_signatures(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Mine minimal rules of up to three conditions that detect attacks with at least 90% precision.

    Each rule is simple enough for a firewall. `log_precision` is its precision on the archive.
    """
    dataset = Dataset(spark, folder)
    output = output or create_scratch_folder(spark, "signatures")
    return mine_signatures(
        dataset.connections(), dataset.logs(), f"{output}/signatures"
    )


def _fit_and_register(spark: SparkSession, fit: FitResult) -> ModelRegistry:
    registry = ModelRegistry(spark, create_scratch_folder(spark, "models"))
    fit.deploy(registry)
    return registry


def _score_archive(dataset: Dataset, fit: FitResult) -> DataFrame:
    deployed_model = _fit_and_register(dataset.spark, fit).deployed()
    scored = with_probability(score_records(dataset.logs(), deployed_model))
    return deduplicate_logs(scored, "label", "attack_probability", "status")
