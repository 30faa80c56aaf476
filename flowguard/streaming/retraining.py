"""Incremental retraining: each day's logs are scored by a model trained on earlier days."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowguard.functions.literals import index_of
from flowguard.functions.times import utc_day
from flowguard.models.detectors import Detector
from flowguard.models.registry import FitResult, ModelRegistry
from flowguard.models.training import fit_linear, update_linear
from flowguard.operators.messages import decode_logs
from flowguard.operators.scoring import score_records, with_probability
from flowguard.sources.result_tables import BatchTable
from flowguard.sources.topics import Topic
from flowguard.streaming.landing import FLAT_LOG_DDL
from flowguard.streaming.runs import StreamRun


class DailyRetraining:
    """Scores the log stream by arrival day, with one model per day.

    When a day's first message arrives, its model is built by updating the preceding model with
    unseen labelled logs from earlier days. Each log is therefore trained on once, and a day's
    labels never leak into the model that scores it. Models are versioned by date in `models`,
    e.g. 20250303; a late-arriving day does not change the models of later days.
    """

    def __init__(self, spark: SparkSession, path: str, training: DataFrame):
        self.training = training
        self.models = ModelRegistry(spark, f"{path}/models")
        self.logs = BatchTable(
            spark, f"{path}/logs", f"{FLAT_LOG_DDL}, arrival_day date", ["arrival_day"]
        )
        self.verdicts = BatchTable(
            spark,
            f"{path}/verdicts",
            "log_offset bigint, arrival_day date, model_day int, device_id string, "
            "timestamp string, label string, attack_probability double, status string",
        )

    def start(self, logs: Topic, run: StreamRun) -> StreamingQuery:
        return run.start(
            run.follow(logs), self._score_batch, [self.logs, self.verdicts]
        )

    def read(self) -> DataFrame:
        """Return verdicts with `model_version`, the current count of earlier days with messages."""
        model_days = [str(version) for version in self.models.versions()]
        version = index_of(model_days, F.col("model_day").cast("string"))
        versioned = self.verdicts.read().withColumn("model_day", version)
        return versioned.withColumnRenamed("model_day", "model_version")

    def _score_batch(self, messages: DataFrame, batch_id: int) -> None:
        decoded = decode_logs(messages).withColumnRenamed("offset", "log_offset")
        self.logs.append(
            decoded.withColumn("arrival_day", utc_day("arrived_at")), batch_id
        )
        batch = self.logs.read_batch(batch_id)
        verdicts = []
        for day in sorted(batch.agg(F.collect_set("arrival_day")).first()[0]):
            daily_logs = batch.filter(F.col("arrival_day") == day)
            scored = with_probability(
                score_records(daily_logs, self._model_for(day, batch_id))
            )
            verdicts.append(
                scored.withColumn("model_day", F.lit(_version_for_day(day)))
            )
        if verdicts:
            self.verdicts.append(reduce(DataFrame.unionByName, verdicts), batch_id)

    def _model_for(self, day: date, batch_id: int) -> Detector:
        version = _version_for_day(day)
        if version not in self.models.versions():
            fit_result = self._fit(day, batch_id)
            fit_result.deploy(
                self.models, version=version, day=day.isoformat(), batch=batch_id
            )
        return self.models.load(version)

    def _fit(self, day: date, batch_id: int) -> FitResult:
        prev_versions = [v for v in self.models.versions() if v < _version_for_day(day)]
        if not prev_versions:
            return fit_linear(self.training)
        # The previous model covers all batches before its own, plus earlier days in its own batch.
        metadata = self.models.notes(prev_versions[-1])
        batch_ids = [
            b for b in self.logs.batches() if metadata["batch"] <= b <= batch_id
        ]
        arrival_day = F.col("arrival_day")
        is_unseen = (F.col("batch") > metadata["batch"]) | (
            arrival_day >= date.fromisoformat(metadata["day"])
        )
        logs = self.logs.read_batches(batch_ids).filter(is_unseen & (arrival_day < day))
        return update_linear(
            self.models.load(prev_versions[-1]), logs.dropna(subset="label")
        )


def _version_for_day(day: date) -> int:
    return day.year * 10_000 + day.month * 100 + day.day
