"""Parsing of watchlist CSV exports into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.csvline import csv_fields
from loglens.functions.text import strip_one_cr

# Header line of every watchlist export, and so the column names in order.
WATCHLIST_HEADER = "id,url,owner_id,name,description,language,created_at,forked_from,deleted,updated_at"
WATCHLIST_COLUMNS = tuple(WATCHLIST_HEADER.split(","))
# Marker of a missing value inside the exports.
MISSING_MARKER = "\\N"


def parse_watchlist(watchlist_csv: DataFrame) -> DataFrame:
    """One row per data line of the exports, the ten columns as text.

    Empty lines and header lines (wherever they occur) give no row.  Missing
    trailing fields are NULL, extra fields are ignored; nothing is trimmed.
    """
    line = strip_one_cr(F.col("csv_line"))
    lines = watchlist_csv.select("export_file", "row_no", line.alias("line")).filter(
        (F.col("line") != "") & (F.col("line") != WATCHLIST_HEADER)
    )
    parsed = lines.select("export_file", "row_no", csv_fields(F.col("line")).alias("f"))
    return parsed.select(
        "export_file",
        "row_no",
        *[F.get(F.col("f"), i).alias(name) for i, name in enumerate(WATCHLIST_COLUMNS)],
    )


def watched_repo(url):
    """owner/name of a watchlist url: the text after the first '/repos/',
    trailing '/' removed; NULL when the url holds no '/repos/'."""
    pos = F.instr(url, "/repos/")
    return F.when(pos > 0, F.regexp_replace(url.substr(pos + 7, F.lit(2**31 - 1)), r"/+\z", ""))
