"""Row-level rules, written as Spark SQL expressions.

Apart from `locate` and `succession`, every function takes and returns SQL strings, for use in
``selectExpr``, ``where`` or ``F.expr``. This passes a rule to Catalyst in one call, whereas
building the same expression tree from ``Column`` objects would take hundreds of JVM calls.
"""
