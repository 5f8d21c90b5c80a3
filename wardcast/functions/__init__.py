"""Column expressions built as Spark SQL strings for ``selectExpr``, ``where`` and ``expr``.

Feature tables have hundreds of columns. A SQL string reaches the JVM in a single Py4J call,
whereas building a ``Column`` takes several calls per operator.
"""
