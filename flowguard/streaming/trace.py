"""A complete, searchable trace of the verdicts that a job processes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowguard.operators.messages import decode_verdicts
from flowguard.schema import VERDICT_FIELDS
from flowguard.sources.result_tables import BatchTable
from flowguard.sources.topics import StartPosition, Topic
from flowguard.streaming.runs import StreamRun

# Trace line template; the placeholders follow the order of VERDICT_FIELDS.
LINE_FORMAT = "Device=%s | Time=%s | Prediction=%s | Original Label=%s"
NULL_TEXT = "None"


def format_trace_line() -> Column:
    fields = (F.coalesce(name, F.lit(NULL_TEXT)) for name in VERDICT_FIELDS)
    return F.format_string(LINE_FORMAT, *fields).alias("line")


class VerdictTrace:
    """Stores a single job's trace: one `line` per verdict, with its `log_offset` and `batch_no`.

    Lines are written before the batch is committed, and replaying a batch adds no duplicates.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(
            spark, path, "log_offset bigint, batch_no bigint, line string"
        )

    def start(
        self,
        verdicts: Topic,
        run: StreamRun,
        start: StartPosition = "latest",
        preview: int = 0,
    ) -> StreamingQuery:
        """Start a standalone query that traces a topic and prints `preview` lines per batch."""

        def trace_batch(messages: DataFrame, batch_id: int) -> None:
            self.add_messages(messages, batch_id)
            for (line,) in self.table.read_batch(batch_id).select("line").take(preview):
                print(line)

        return run.start(run.follow(verdicts, start), trace_batch, [self.table])

    def add_messages(self, verdicts: DataFrame, batch_id: int) -> None:
        self.add_lines(
            decode_verdicts(verdicts).select("offset", format_trace_line()), batch_id
        )

    def add_lines(self, lines: DataFrame, batch_id: int) -> None:
        trace_df = lines.withColumns(
            {"log_offset": F.col("offset"), "batch_no": F.lit(batch_id)}
        )
        self.table.append(trace_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()
