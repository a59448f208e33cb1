"""SQL functions for spec expressions.

``register_sql_functions(spark)`` defines temporary SQL functions so that SQL text
in specs (derived columns, filters) can call them. They are SQL-bodied
functions, which Spark inlines into the plan, so they run as native expressions.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from .hashing import TOKEN_ALPHABET

_FUNCTIONS = {
    "seeded_token": f"""
        (n INT, seed BIGINT) RETURNS STRING
        RETURN CASE WHEN seed IS NULL THEN NULL WHEN n <= 0 THEN '' ELSE array_join(transform(sequence(1, n),
            i -> substr('{TOKEN_ALPHABET}',
                        CAST(pmod(CAST(conv(substr(md5(concat(CAST(seed AS STRING), ':', CAST(i AS STRING))), 1, 8),
                                            16, 10) AS BIGINT), 62) + 1 AS INT), 1)), '') END""",
    "keep_exact_length": """
        (s STRING, n INT) RETURNS STRING
        RETURN CASE WHEN char_length(s) = n THEN s END""",
    "strip_pattern": """
        (s STRING, pattern STRING) RETURNS STRING
        RETURN regexp_replace(s, pattern, '')""",
}


def register_sql_functions(spark: SparkSession, replace: bool = False) -> list[str]:
    """Create the temporary SQL functions (those already defined in the session are
    kept unless ``replace``); returns their names."""
    for name, body in _FUNCTIONS.items():
        if replace or not spark.catalog.functionExists(name):
            spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{body}")
    return list(_FUNCTIONS)
