"""Masking of variable message parts into templates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Replacement rules, applied in this order:
#   URLs from http:// or https:// up to ',' or white space -> <url>
#   maximal runs of 0-9a-f of length 7 or more holding a digit -> <hex>
#   maximal runs of digits -> <n>
#   white-space separated tokens still holding '/' -> <repo>
MASKING_RULES = (
    (r"https?://[^,\s]*", "<url>"),
    (r"(?<![0-9a-f])(?=[0-9a-f]*[0-9])[0-9a-f]{7,}(?![0-9a-f])", "<hex>"),
    (r"[0-9]+", "<n>"),
    (r"(?<!\S)\S*/\S*", "<repo>"),
)


def message_template(message: Column) -> Column:
    out = message
    for pattern, replacement in MASKING_RULES:
        out = F.regexp_replace(out, pattern, replacement)
    return out
