"""The site id as a session SQL function, so SQL callers can use it by name.

The function body is plain Spark SQL, so it runs inside the JVM with whole-stage code
generation; no Python worker is involved.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from provmesh.functions.address import SITE_ID_SEPARATOR, STRIP_CHARS

SITE_ID_FUNCTION = "stable_site_id"


def _sql_literal(chars: str) -> str:
    """A Spark SQL string literal, with every character as a \\uXXXX escape."""
    return "'" + "".join(f"\\u{ord(c):04x}" for c in chars) + "'"


def _part(arg: str) -> str:
    return (f"replace(upper(btrim(coalesce({arg}, ''), {_sql_literal(STRIP_CHARS)})), "
            f"'  ', ' ')")


def register_site_id_function(spark: SparkSession, name: str = SITE_ID_FUNCTION) -> str:
    """Create ``name(line1, city, state, postal_code [, line2])`` for this session."""
    parts = ", ".join(_part(a) for a in ("line1", "city", "state", "postal_code", "line2"))
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(
            line1 STRING, city STRING, state STRING, postal_code STRING,
            line2 STRING DEFAULT NULL)
        RETURNS STRING
        RETURN substring(sha1(concat_ws('{SITE_ID_SEPARATOR}', {parts})), 1, 16)""")
    return name
