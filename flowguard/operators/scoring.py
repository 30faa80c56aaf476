"""Score records to produce verdicts. All transforms are row-wise, for batch or streaming use."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowguard.functions.records import attack_probability, status_of
from flowguard.models.base import Model
from flowguard.schema import MODEL_INPUTS, NO_LABEL, PREDICTION, require_columns


def score_records(records: DataFrame, model: Model) -> DataFrame:
    """Add `margin`, `prediction`, `status` and `original_label`.

    The margin is null if the model does not produce one. If the input has no label column,
    `original_label` is 'N/A'; null labels stay null.
    """
    require_columns(records, MODEL_INPUTS, "the model input")
    predictions = model.predict(records)
    require_columns(
        predictions, [PREDICTION], f"the output of the model {model.name!r}"
    )
    verdict_columns = {
        "margin": (
            F.col("margin")
            if "margin" in predictions.columns
            else F.lit(None).cast("double")
        ),
        "status": status_of(F.col("prediction")),
        "original_label": (
            F.col("label") if "label" in records.columns else F.lit(NO_LABEL)
        ),
    }
    return predictions.withColumnRenamed(PREDICTION, "prediction").withColumns(
        verdict_columns
    )


def with_probability(verdicts: DataFrame) -> DataFrame:
    """Add `attack_probability`, the logistic function of the margin."""
    return verdicts.withColumn(
        "attack_probability", attack_probability(F.col("margin"))
    )
