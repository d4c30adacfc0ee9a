"""A copy of the log that can be shared outside the team."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.operators.lines import distinct_lines
from loglens.sources.text import write_text_files

# A value runs from its label to the next comma or white space.
KEY_PATTERN = r"Access: ([^,\s]*)"
IP_PATTERN = r"IP: [^,\s]+"
PSEUDONYM_DIGITS = 11


def pseudonymized(raw: Column, salt: str) -> Column:
    """Replace each access key by a digest of ``salt`` and the key."""
    between = F.split(raw, KEY_PATTERN, -1)
    labels = F.transform(
        F.regexp_extract_all(raw, F.lit(KEY_PATTERN), 1),
        lambda key: F.concat(F.lit("Access: "), F.when(key == "", "").otherwise(
            F.substring(F.sha2(F.concat(F.lit(salt), key), 256), 1, PSEUDONYM_DIGITS))),
    )
    return F.array_join(F.zip_with(between, labels, lambda text, label: F.concat(text, F.coalesce(label, F.lit("")))), "")


def log_release(lines: DataFrame, salt: str = "release") -> DataFrame:
    """Every log line once, with access keys replaced by pseudonyms and client
    addresses masked.

    Equal keys get equal pseudonyms in all files, so counts per key survive.  Who
    knows the salt can test a guessed key, so a real release needs a secret one.
    """
    line = F.regexp_replace(pseudonymized(F.col("raw"), salt), IP_PATTERN, "IP: 0.0.0.0")
    return distinct_lines(lines.select("log_file", "line_no", "raw")).select("log_file", "line_no", line.alias("line"))


def publish_log(lines: DataFrame, path: str, salt: str = "release") -> DataFrame:
    """Write the released lines as one gzip text file per log file below ``path``
    and return them.  A rerun replaces the files."""
    released = log_release(lines, salt)
    write_text_files(released, path, "log_file", "line_no", "line")
    return released
