"""Column expressions for interpreting connection records and their verdicts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowguard.schema import ATTACK, NORMAL, NORMAL_LABEL, NUMBER_FIELDS, RATES


def is_attack(label_col: str = "label") -> Column:
    """Return true for any label that is not exactly 'normal', including null."""
    return ~F.col(label_col).eqNullSafe(NORMAL_LABEL)


def class_name(attack_flag: Column) -> Column:
    return F.when(attack_flag, "attack").otherwise("normal")


def record_class() -> Column:
    return class_name(is_attack())


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def is_complete() -> Column:
    """Return whether the record has all numeric features required for scoring."""
    return F.expr(" AND ".join(_is_not_null_sql(name) for name in NUMBER_FIELDS))


def missing_features() -> Column:
    """Return the comma-separated names of the record's missing numeric features."""
    names_sql = ", ".join(
        f"if({_is_not_null_sql(name)}, NULL, '{name}')" for name in NUMBER_FIELDS
    )
    return F.expr(f"concat_ws(',', {names_sql})")


def is_predicted_attack(margin_col: str = "margin") -> Column:
    """Return whether the model predicts an attack; false if the margin is null."""
    return (F.col(margin_col) > 0).eqNullSafe(True)


def status_of(prediction: Column) -> Column:
    """Map a prediction of 1 to 'ATTACK' and anything else, including null, to 'NORMAL'."""
    return F.when(prediction == 1, ATTACK).otherwise(NORMAL)


def is_attack_status(status_col: str = "status") -> Column:
    return F.col(status_col).eqNullSafe(ATTACK)


def attack_probability(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


def device_name(number: Column) -> Column:
    """Format a device name, zero-padded to at least three digits, e.g. 'device_001'."""
    return F.format_string("device_%03d", number)


def _is_not_null_sql(name: str) -> str:
    if name in RATES:
        return f"((abs(`{name}`) < double('inf')) <=> true)"
    return f"(`{name}` IS NOT NULL)"
