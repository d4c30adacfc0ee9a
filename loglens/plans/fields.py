"""Named values inside log messages, without a parser for each kind of message."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.operators.lines import distinct_lines
from loglens.storage import save_table

# From the narrowest type on; a field has the widest type among its values.
TYPES = ("bigint", "double", "string")


def _named_value(piece: Column) -> Column:
    """``name: value``, the name being the letters and spaces just before the first ': '."""
    before = F.substring_index(piece, ": ", 1)
    return F.struct(
        F.trim(F.regexp_extract(before, r"[A-Za-z ]*\z", 0)).alias("name"),
        F.substring(piece, F.length(before) + 3, F.length(piece)).alias("value"),
    )


def save_message_values(lines: DataFrame, table: str = "message_values") -> DataFrame:
    """One row per log line with a message: log_file, line_no, stage, ts and ``fields``.

    ``fields`` maps each name to its values in order, so ``fields['Remaining'][0]`` is the
    first remaining quota of a line.
    """
    pieces = F.filter(F.split("message", ", ", -1), lambda piece: piece.contains(": "))
    found = F.filter(F.transform(pieces, _named_value), lambda v: v["name"] != "")
    picked = distinct_lines(lines.filter(F.col("message").isNotNull()).select("log_file", "line_no", "stage", "ts", found.alias("found")))
    names = F.array_distinct(F.col("found")["name"])
    values = F.transform(names, lambda n: F.transform(F.filter("found", lambda v: v["name"] == n), lambda v: v["value"]))
    return save_table(picked.select("log_file", "line_no", "stage", "ts", F.map_from_arrays(names, values).alias("fields")), table)


def message_fields(values: DataFrame) -> DataFrame:
    """Per stage and field: type of the values, number of lines and range of time."""

    def width(value: Column) -> Column:
        """Place in ``TYPES``, from 1 on; 0 for an empty value."""
        return (
            F.when(value == "", 0)
            .when(value.rlike(r"^-?[0-9]+\z") & value.try_cast("bigint").isNotNull(), 1)
            .when(value.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), 2)
            .otherwise(3)
        )

    named = values.select("stage", "ts", F.explode("fields").alias("field", "all"))
    return named.groupBy("stage", "field").agg(
        F.max(F.array_max(F.transform("all", width))).alias("width"), F.count(F.lit(1)).alias("n"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    ).select("stage", "field", F.get(F.array(*map(F.lit, TYPES)), F.col("width") - 1).alias("type"), "n", "first_ts", "last_ts")
