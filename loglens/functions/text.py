"""Line tokenization and small string helpers.

A crawler log line reads ``LEVEL, TIMESTAMP, fetcher-CLIENT -- STAGE.rb: MESSAGE``.
The standard tokenization rewrites the envelope delimiters to comma-space and
splits the whole line on comma-space, so message parts become fields too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Envelope delimiters rewritten to ", " before splitting: " -- ", ".rb: " (literal
# dot) and ", fetcher-".  One alternation, so each is replaced where it is found.
DELIMITER_PATTERN = r" -- |\.rb: |, fetcher-"
FIELD_SEPARATOR = ", "


def strip_one_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


# Literal replacements that give the same text as the one-pass alternation
# above, in this order: ", fetcher-" first so that separators created by later
# replacements are not rewritten again (the alternation never rescans its
# output).  Two byte sequences are the only places where they could differ:
# ".rb: -- " (two delimiters overlapping) and ", fetcher--- " (a replacement
# completing a " -- "); lines holding either take the regular expression.
_LITERAL_ORDER = (", fetcher-", " -- ", ".rb: ")
_AMBIGUOUS = (".rb: -- ", ", fetcher--- ")
# Control character used as a one-character split marker; a line that already
# holds it takes the regular expression path.
_MARK = "\u0001"


def _literal_fields(raw: Column) -> Column:
    text = raw
    for delimiter in _LITERAL_ORDER:
        text = F.replace(text, F.lit(delimiter), F.lit(FIELD_SEPARATOR))
    return F.split(F.replace(text, F.lit(FIELD_SEPARATOR), F.lit(_MARK)), _MARK, -1)


def _regex_fields(raw: Column) -> Column:
    normalized = F.regexp_replace(raw, DELIMITER_PATTERN, FIELD_SEPARATOR)
    return F.split(normalized, FIELD_SEPARATOR, -1)


def tokenize(raw: Column) -> Column:
    """Array of fields of the standard tokenization; empty pieces are kept.

    Literal replaces and a one-character split cost a fraction of a regular
    expression per line; the expression is kept for the rare lines where the
    two could disagree.
    """
    slow = raw.contains(_MARK)
    for seq in _AMBIGUOUS:
        slow = slow | raw.contains(seq)
    return F.when(slow, _regex_fields(raw)).otherwise(_literal_fields(raw))


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based), NULL when the line has fewer fields."""
    return F.get(fields, index)


def after_first(text: Column, marker: str) -> Column:
    """Text after the first occurrence of ``marker``; NULL when it is absent."""
    pos = F.instr(text, marker)
    return F.when(pos > 0, text.substr(pos + len(marker), F.lit(2**31 - 1)))


def extract_or_null(text: Column, pattern: str, group: int = 1) -> Column:
    """Capture group of the first match of ``pattern``; NULL when nothing matches.

    Written with ``text`` referenced once, so that filters which inline it stay
    small.
    """
    return F.get(F.regexp_extract_all(text, F.lit(pattern), group), 0)


def nonempty(value: Column) -> Column:
    """``value`` with the empty string turned into NULL."""
    return F.when(value != "", value)


def strip_trailing_slashes(text: Column) -> Column:
    return F.regexp_replace(text, r"/+\z", "")
