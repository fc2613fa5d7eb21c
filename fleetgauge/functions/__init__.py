"""Reusable Spark SQL expressions.

The helpers take and return SQL strings. They compose with f-strings, run inside whole-stage code generation, and
need only one JVM call per final expression, regardless of nesting depth.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*sql_exprs: str) -> list[Column]:
    """Convert SQL strings to Columns, for ``agg`` and other methods with no ``selectExpr`` equivalent."""
    return [F.expr(sql_expr) for sql_expr in sql_exprs]


def evaluate_once(*aliased_exprs: str) -> str:
    """Wrap ``<sql> AS <name>`` expressions in a single-row generator that acts as an optimisation barrier.

    Catalyst inlines an expression into every downstream filter on it, and fuses chained selects into one method, which
    the JVM will not compile if it is too long. A generator prevents both, at the cost of one small allocation per row.
    Only one generator is allowed per select.
    """
    return f"inline(array(struct({', '.join(aliased_exprs)})))"
