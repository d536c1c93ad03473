"""Strict CSV parsing, for input where malformed values must be reported rather than silently coerced."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Possessive quantifiers keep matching linear and avoid JVM stack overflows on long fields.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_INTEGER = "[+-]?[0-9]++"
_REAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|(?i:nan)"

# Stricter than Spark's casts, which also accept 'yes' as a boolean, '2024' as a date and padded numbers.
_TYPE_PATTERNS = {
    "smallint": _INTEGER,
    "int": _INTEGER,
    "bigint": _INTEGER,
    "float": _REAL,
    "double": _REAL,
    "boolean": "(?i:true|false)",
    "date": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def parse_csv_line(line: str) -> Column:
    """Split a CSV line into an array of unquoted fields, or return null if its quoting is malformed."""
    return expr(rf"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
                  WHEN {line} RLIKE r'\A{_FIELD}(?:,{_FIELD})*+\z' THEN transform(
                      regexp_extract_all(concat({line}, ','), r'({_FIELD}),', 1),
                      field -> if(startswith(field, '"'),
                                  replace(substring(field, 2, length(field) - 2), '""', '"'),
                                  field))
             END""")


def build_row_pattern(*dtypes: str) -> str:
    """Build a regex matching comma-separated values of the given types, any of which may be empty."""
    return r"\A" + ",".join(f"(?:{_TYPE_PATTERNS[dtype]})?" for dtype in dtypes) + r"\z"


def parse_text(text: str, dtype: str) -> Column:
    """Cast text to the given type, returning null if it is malformed or out of range."""
    if dtype == "string":
        return expr(text)
    return expr(
        f"if({text} RLIKE r'{build_row_pattern(dtype)}', try_cast({text} AS {dtype}), NULL)"
    )


def parse_braced_list(text: str, element_type: str) -> Column:
    """Parse an array literal such as ``{a,b,c}``, with ``NULL`` for a null element. Malformed input fails the job."""
    return expr(
        rf"""CASE WHEN {text} = '{{}}' THEN cast(array() AS array<{element_type}>)
                  WHEN {text} LIKE '{{%}}' THEN transform(
                      split(substring({text}, 2, length({text}) - 2), ',', -1),
                      entry -> if(upper(trim(entry)) = 'NULL', NULL, coalesce(
                          try_cast(entry AS {element_type}), raise_error(concat('Bad list entry in ', {text})))))
                  WHEN {text} IS NOT NULL THEN raise_error(concat('Not a brace-delimited list: ', {text}))
             END"""
    )


def format_braced_list(values: str) -> Column:
    """Format an array as ``{a,b,c}``. Inverse of :func:`parse_braced_list`."""
    return expr(
        f"concat('{{', array_join(cast({values} AS array<string>), ',', 'NULL'), '}}')"
    )
