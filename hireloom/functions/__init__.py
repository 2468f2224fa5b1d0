"""Row-level expression helpers.

Most helpers take and return Spark SQL expression strings, for use in ``selectExpr``, ``where`` and
``F.expr``. An entire expression is then sent to the JVM in one call instead of one call per operator,
which keeps plan construction down to milliseconds. No helper raises on malformed input, with or without
ANSI mode, and none depends on the session time zone.
"""
