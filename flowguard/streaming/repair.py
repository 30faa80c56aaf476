"""Repair logs scored as normal only because a numeric feature is missing or has the wrong type."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowguard.functions.costly import prevent_filter_pushdown
from flowguard.functions.literals import array_literal
from flowguard.functions.records import finite, is_complete
from flowguard.models.detectors import Detector
from flowguard.models.scaler import Scaler
from flowguard.operators.messages import STRING_PREFIX, decode, extract_fields_as_text
from flowguard.operators.scoring import score_records
from flowguard.schema import FIELDS, NUMBER_FIELDS, TEXT_FIELDS, log_schema
from flowguard.sources.result_tables import BatchTable
from flowguard.sources.topics import ARRIVAL_TYPE, Topic
from flowguard.streaming.runs import StreamRun
from flowguard.streaming.scoring import as_verdict_messages

# Matches a JSON number, or a string of digits with an optional minus sign and fractional part.
_RECOVERABLE_NUMBER_PATTERN = (
    rf"\A(?:-?[0-9][0-9.eE+-]*|{STRING_PREFIX}-?[0-9]+(?:\.[0-9]+)?)\z"
)


class LogRepair:
    """Stores repaired records and publishes a corrected verdict for each."""

    def __init__(self, spark: SparkSession, path: str):
        record_ddl = ", ".join(
            f"`{n}` {'string' if n in TEXT_FIELDS else 'double'}" for n in FIELDS
        )
        self.table = BatchTable(
            spark,
            path,
            f"offset bigint, arrival {ARRIVAL_TYPE}, timestamp string, device_id string, {record_ddl}, "
            "recovered array<string>, filled array<string>",
        )

    def start(
        self, logs: Topic, detector: Detector, output: Topic, run: StreamRun
    ) -> StreamingQuery:
        def repair_batch(messages: DataFrame, batch_id: int) -> None:
            self.table.append(repair_logs(messages, detector.scaler), batch_id)
            verdicts = score_records(self.table.read_batch(batch_id), detector)
            output.publish(as_verdict_messages(verdicts, detector), batch_id)

        output.create()
        return run.start(run.follow(logs), repair_batch, [self.table, output])

    def read(self) -> DataFrame:
        return self.table.read()


def repair_logs(messages: DataFrame, scaler: Scaler) -> DataFrame:
    """Return the incomplete records, decoded and with their missing numeric features repaired.

    A feature is `recovered` if its JSON field holds a finite number of any type, such as 7.0 or "7"
    for an int. Otherwise it is `filled`: imputed with the scaler's mean, or 0 for a binary feature.
    Both columns list the names of the affected features.
    """
    logs = decode(messages, log_schema()).filter(F.col("message.features").isNotNull())
    logs = logs.select(
        "*", "message.timestamp", "message.device_id", "message.features.*"
    )
    defaults = [
        {"name": name, "fill": scaler.means.get(name, 0.0)} for name in NUMBER_FIELDS
    ]
    candidates = F.arrays_zip(
        array_literal(defaults, "struct<name string, fill double>").alias("default"),
        F.transform(F.array(*NUMBER_FIELDS), finite).alias("decoded"),
        F.transform(extract_fields_as_text(NUMBER_FIELDS), _recover_number).alias(
            "sent"
        ),
    )

    def list_features(recovered: bool) -> Column:
        missing = F.filter(
            "numbers", lambda n: n.decoded.isNull() & (n.sent.isNull() != recovered)
        )
        return missing["default"]["name"]

    values = F.transform(
        "numbers", lambda n: F.coalesce(n.decoded, n.sent, n.default.fill)
    )
    return (
        logs.filter(~is_complete())
        .withColumn("numbers", prevent_filter_pushdown(candidates))
        .withColumns(
            {
                "values": values,
                "recovered": list_features(True),
                "filled": list_features(False),
            }
        )
        .withColumns(
            {name: F.col("values")[index] for index, name in enumerate(NUMBER_FIELDS)}
        )
        .drop("message", "numbers", "values")
    )


def _recover_number(member: Column) -> Column:
    number = F.replace(member, F.lit(STRING_PREFIX)).try_cast("double")
    return F.when(member.rlike(_RECOVERABLE_NUMBER_PATTERN), finite(number))
