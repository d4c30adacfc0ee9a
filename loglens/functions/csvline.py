"""CSV parsing of text lines with built-in string expressions.

Fields are separated by commas; a field in double quotes may hold commas and a
doubled quote inside stands for one quote.  Splitting happens on commas that are
followed by an even number of quotes, i.e. commas outside quoted fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OUTSIDE_QUOTES_COMMA = r',(?=(?:[^"]*"[^"]*")*[^"]*\z)'


def _unquote(value: Column) -> Column:
    quoted = value.startswith('"') & value.endswith('"') & (F.length(value) >= 2)
    inner = F.regexp_replace(F.regexp_extract(value, r'^"(.*)"\z', 1), '""', '"')
    return F.when(quoted, inner).otherwise(value)


def csv_fields(line: Column) -> Column:
    """Array of the unquoted fields of one CSV line."""
    return F.transform(F.split(line, _OUTSIDE_QUOTES_COMMA, -1), _unquote)
