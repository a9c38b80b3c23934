"""NPI checks as native column expressions.

An NPI is ten ASCII digits whose last digit is a Luhn check digit computed over the
card-issuer prefix 80840 followed by the first nine digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NPI_PREFIX = "80840"  # health-industry issuer prefix the Luhn check runs over


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def npi_format_ok(c) -> Column:
    """True when the value is exactly ten ASCII digits; NULL stays NULL."""
    return _as_col(c).rlike("\\A[0-9]{10}\\z")


def npi_luhn_ok(c) -> Column:
    """True when the value has the NPI format and passes the Luhn check over 80840+digits."""
    v = _as_col(c)
    fmt = npi_format_ok(v)
    return F.when(fmt, F.call_function("luhn_check", F.concat(F.lit(NPI_PREFIX), v))).otherwise(fmt)


# --- the same checks as SQL text, for DuckDB reference queries ---------------------------

def sql_npi_format_ok(expr: str) -> str:
    return f"regexp_full_match({expr}, '[0-9]{{10}}')"


def sql_npi_luhn_ok(expr: str) -> str:
    digits = NPI_PREFIX
    n = len(digits) + 10
    terms = []
    for pos in range(n):
        from_right = n - 1 - pos
        d = (str(int(digits[pos])) if pos < len(digits)
             else f"(ascii(substr({expr}, {pos - len(digits) + 1}, 1)) - 48)")
        terms.append(f"(CASE WHEN {d} * 2 > 9 THEN {d} * 2 - 9 ELSE {d} * 2 END)"
                     if from_right % 2 == 1 else d)
    return (f"(CASE WHEN {sql_npi_format_ok(expr)} THEN ({' + '.join(terms)}) % 10 = 0 "
            f"ELSE {sql_npi_format_ok(expr)} END)")
