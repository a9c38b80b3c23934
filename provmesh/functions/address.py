"""Address cleaning and the practice site id, as native Spark column expressions.

A site id is a 16-hex-digit fingerprint of an address. It is a stored key, so it must be
reproduced byte for byte: the parts are taken in the order line1, city, state, postal code,
line2; a NULL part is ''; white space is stripped from both ends; the part is upper-cased;
each pair of spaces becomes one space in a single left-to-right pass (three or four spaces
become two); the parts are joined with '|' and hashed with SHA-1; the first 16 lower-case
hex digits are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ADDRESS_FIELDS = ("line1", "line2", "city", "state", "postal_code")

# The order of address parts inside the site id key.
SITE_ID_PART_ORDER = ("line1", "city", "state", "postal_code", "line2")

# Code points stripped from both ends of each site id part: the characters that Python's
# str.strip() treats as white space.
STRIP_CHARS = (
    "\t\n\x0b\x0c\r"                          # U+0009-000D
    "\x1c\x1d\x1e\x1f "                       # U+001C-0020
    "\x85\xa0\u1680"                          # U+0085, U+00A0, U+1680
    "\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a"          # U+2000-200A
    "\u2028\u2029\u202f\u205f\u3000"          # U+2028, U+2029, U+202F, U+205F, U+3000
)

# The same set as a Java regex character class, used to collapse runs of white space.
WHITESPACE_CLASS = (
    "[\\x{0009}-\\x{000D}\\x{001C}-\\x{0020}\\x{0085}\\x{00A0}\\x{1680}"
    "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

SITE_ID_SEPARATOR = "|"
EMPTY_SITE_ID = "500fdcc0491c0a59"  # site id of an address with all five parts missing


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def site_id_part(c) -> Column:
    """One cleaned site id part: NULL as '', stripped, upper-cased, space pairs halved."""
    stripped = F.btrim(F.coalesce(_as_col(c), F.lit("")), F.lit(STRIP_CHARS))
    return F.replace(F.upper(stripped), F.lit("  "), F.lit(" "))


def fingerprint(parts: list[Column]) -> Column:
    """First 16 hex digits of SHA-1 over the parts joined by the separator."""
    return F.substring(F.sha1(F.concat_ws(SITE_ID_SEPARATOR, *parts)), 1, 16)


def site_id(line1, city, state, postal_code, line2=None) -> Column:
    """Site id of five address parts (columns or names); ``line2`` may be omitted."""
    if line2 is None:
        line2 = F.lit(None).cast("string")
    return fingerprint([site_id_part(p) for p in (line1, city, state, postal_code, line2)])


def site_id_of_struct(address) -> Column:
    """Site id of an address struct; a NULL struct gives the empty site."""
    a = _as_col(address)
    return site_id(*(a.getField(f) for f in SITE_ID_PART_ORDER))


def display_field(c) -> Column:
    """Light cleaning for displayed address fields: trim U+0020 only, then upper-case."""
    return F.upper(F.btrim(_as_col(c), F.lit(" ")))


def flatten_address(address, prefix: str = "") -> list[Column]:
    """The five fields of an address struct as columns; a NULL struct gives five NULLs."""
    a = _as_col(address)
    return [a.getField(f).alias(f"{prefix}{f}") for f in ADDRESS_FIELDS]


NORM_SUFFIX = {"line1": "line1_norm", "line2": "line2_norm", "city": "city_norm",
               "state": "state_norm", "postal_code": "postal_norm"}


def normalized_fields(address) -> list[Column]:
    """Display-cleaned fields of an address struct, named ``<field>_norm``."""
    a = _as_col(address)
    return [display_field(a.getField(f)).alias(NORM_SUFFIX[f]) for f in ADDRESS_FIELDS]


def collapse_whitespace(c) -> Column:
    """NULL as '', every run of white space as one space, ends stripped, upper-cased."""
    spaced = F.regexp_replace(F.coalesce(_as_col(c), F.lit("")), WHITESPACE_CLASS + "+", " ")
    return F.upper(F.btrim(spaced, F.lit(" ")))


def word_bucket(word: Column, count: Column) -> Column:
    """Which of ``count`` buckets of a word list holds ``word``."""
    return F.pmod(F.hash(word), count)


def abbreviate_words(c, abbreviations: Column) -> Column:
    """Replace whole words found in ``abbreviations`` by their short form.

    ``abbreviations`` is an array of maps, one for each :func:`word_bucket`. A word matches after
    removing one trailing '.'; words not in the list stay unchanged.
    """
    def short(word: Column) -> Column:
        plain = F.regexp_replace(word, "[.]\\z", "")
        return F.try_element_at(F.get(abbreviations, word_bucket(plain, F.size(abbreviations))), plain)
    return F.array_join(F.transform(F.split(_as_col(c), " "), lambda w: F.coalesce(short(w), w)), " ")


def standard_postal(c) -> Column:
    """ZIP+4 keeps its first five digits; a four-digit ZIP regains its leading zero."""
    p = _as_col(c)
    return (F.when(p.rlike("\\A[0-9]{5}-[0-9]{4}\\z"), F.substring(p, 1, 5))
            .when(p.rlike("\\A[0-9]{4}\\z"), F.concat(F.lit("0"), p))
            .otherwise(p))


def standardized_fields(address, abbreviations: Column) -> dict[str, Column]:
    """Standardised address parts and the standardised site id over them."""
    a = _as_col(address)
    std = {f: collapse_whitespace(a.getField(f)) for f in ADDRESS_FIELDS}
    std["line1"] = abbreviate_words(std["line1"], abbreviations)
    std["line2"] = abbreviate_words(std["line2"], abbreviations)
    std["postal_code"] = standard_postal(std["postal_code"])
    out = {
        "std_line1": std["line1"], "std_line2": std["line2"], "std_city": std["city"],
        "std_state": std["state"], "std_postal": std["postal_code"],
    }
    out["std_site_id"] = fingerprint([std[f] for f in SITE_ID_PART_ORDER])
    return out


# --- the same definitions as SQL text, for DuckDB reference queries ----------------------

def sql_chars(chars: str) -> str:
    return "||".join(f"chr({ord(c)})" for c in chars)


def sql_site_id_part(expr: str) -> str:
    return (f"replace(upper(trim(coalesce({expr}, ''), {sql_chars(STRIP_CHARS)})), "
            f"'  ', ' ')")


def sql_site_id(struct_expr: str) -> str:
    """SQL text computing the site id of an address struct expression."""
    parts = ", ".join(sql_site_id_part(f"{struct_expr}.{f}") for f in SITE_ID_PART_ORDER)
    return f"substr(sha1(concat_ws('|', {parts})), 1, 16)"


def sql_display_field(expr: str) -> str:
    return f"upper(trim({expr}, ' '))"


def sql_collapse_whitespace(expr: str) -> str:
    return f"upper(trim(regexp_replace(coalesce({expr}, ''), '{WHITESPACE_CLASS}+', ' ', 'g'), ' '))"


def sql_abbreviate_words(expr: str, map_expr: str) -> str:
    return (f"array_to_string(list_transform(string_split({expr}, ' '), "
            f"lambda w: coalesce({map_expr}[regexp_replace(w, '[.]$', '')], w)), ' ')")


def sql_standard_postal(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '[0-9]{{5}}-[0-9]{{4}}') THEN left({expr}, 5) "
            f"WHEN regexp_full_match({expr}, '[0-9]{{4}}') THEN '0' || {expr} ELSE {expr} END")


def sql_standardized_fields(struct_expr: str, map_expr: str) -> dict[str, str]:
    """SQL text for the standardised parts and standardised site id of an address struct."""
    c = {f: sql_collapse_whitespace(f"{struct_expr}.{f}") for f in ADDRESS_FIELDS}
    out = {"std_line1": sql_abbreviate_words(c["line1"], map_expr),
           "std_line2": sql_abbreviate_words(c["line2"], map_expr),
           "std_city": c["city"], "std_state": c["state"],
           "std_postal": sql_standard_postal(c["postal_code"])}
    parts = ", ".join(out[k] for k in ("std_line1", "std_city", "std_state", "std_postal", "std_line2"))
    out["std_site_id"] = f"substr(sha1(concat_ws('|', {parts})), 1, 16)"
    return out
