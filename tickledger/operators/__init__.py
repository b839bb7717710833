"""DataFrame -> DataFrame operators.

Each operator is lazy: it only adds to the logical plan, and the caller's
action decides when Spark runs it.
"""
