"""Wrappers that avoid optimizer and codegen slowdowns for expensive expressions in any plan."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_filter_pushdown(expr: Column) -> Column:
    """Prevent downstream filters from re-evaluating an expression.

    Spark pushes a filter below a projection by inlining the projected expression, so JSON parsing
    or model scoring would run once per predicate. Constraint propagation then derives a constraint
    for every combination of input aliases, which effectively hangs with 41 aliased features.
    Wrapping the expression in a generator blocks the pushdown.
    """
    return F.explode(F.array(expr))


def isolate_codegen(expr: Column) -> Column:
    """Exclude the projection containing a very large expression from whole-stage codegen.

    Whole-stage codegen compiles a stage into one Java method. The JVM does not JIT-compile methods
    over 8,000 bytes, so they run about ten times slower. A projection containing a lambda is
    excluded from the stage and compiled as many small methods instead.
    """
    return F.when(F.expr("exists(array(true), always -> always)"), expr)
