"""Named envelope columns of a log line: time, access key and repositories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.functions.text import extract_or_null, field, nonempty

# The four levels and five stages a well-formed line carries.
LEVELS = ("DEBUG", "INFO", "WARN", "ERROR")
STAGES = ("event_processing", "data_retrieval", "api_client", "retriever", "crawler")

# ISO-8601 instant with seconds, optional fraction and a mandatory zone
# (Z or +HH:MM / -HH:MM).  Text that does not read so gives a NULL time.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"

# owner/name after "URL: http(s)://host/repos/"; name stops at '/', '?', ',' or space.
API_REPO_PATTERN = r"URL: https?://[^/]+/repos/([^/?\s]+/[^/?,\s]+)"
# "Repo owner/name exists" written by the crawler stage.
REPO_MENTION_PATTERN = r"^Repo (\S*/\S*) exists"
# Access key in field 7: the text after "Access: " up to the next comma.
ACCESS_KEY_PATTERN = r"Access: ([^,]*)"


def parse_timestamp(ts_text: Column) -> Column:
    """UTC instant of an ISO-8601 text with zone; NULL when it does not parse.

    Text that does not match the pattern extracts as '' and reads as NULL, so
    ``ts_text`` is referenced once (filters that inline it stay small).
    """
    return F.try_to_timestamp(F.regexp_extract(ts_text, TIMESTAMP_PATTERN, 0))


def access_key(fields: Column) -> Column:
    return nonempty(F.regexp_extract(field(fields, 7), ACCESS_KEY_PATTERN, 1))


def api_repo(stage: Column, msg: Column) -> Column:
    """owner/name of a repository URL on api_client lines, NULL elsewhere."""
    return F.when(stage == "api_client", nonempty(F.regexp_extract(msg, API_REPO_PATTERN, 1)))


def repo_mention(stage: Column, msg: Column) -> Column:
    """owner/name of a 'Repo X exists' message on crawler lines, NULL elsewhere."""
    return F.when(stage == "crawler", extract_or_null(msg, REPO_MENTION_PATTERN, 1))


def hour_text(ts_text: Column) -> Column:
    """Hour as written: text after the first 'T' up to ':' or 'T'; NULL if empty."""
    return nonempty(F.regexp_extract(ts_text, r"^[^T]*T([^:T]*)", 1))


def repo_name_part(repo: Column) -> Column:
    """Bare repository name: the text after the last '/' of owner/name."""
    return F.substring_index(repo, "/", -1)
