"""Parts of api_client request messages and the kind of endpoint requested.

Parts are read from the message text (everything after the first '.rb: ') by
their labels, so a status text holding ', ' does not shift later parts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.functions.text import extract_or_null, nonempty, strip_trailing_slashes

SUCCESS_PREFIX = "Successful request. URL: "
FAILURE_PREFIX = "Failed request. URL: "


def outcome(message: Column) -> Column:
    """'success' or 'failure' for request messages, NULL otherwise."""
    return (
        F.when(message.startswith(SUCCESS_PREFIX), F.lit("success"))
        .when(message.startswith(FAILURE_PREFIX), F.lit("failure"))
    )


def _int_part(message: Column, label: str) -> Column:
    return extract_or_null(message, label + r"(-?[0-9]+)", 1).try_cast("int")


def url(message: Column) -> Column:
    return extract_or_null(message, r"URL: (.*?)(?:, |\z)", 1)


def status_code(message: Column) -> Column:
    return _int_part(message, "Status code: ")


def status_text(message: Column) -> Column:
    return extract_or_null(message, r"Status: (.*?)(?:, Access: |\z)", 1)


def access_key(message: Column) -> Column:
    return nonempty(F.regexp_extract(message, r"Access: ([^,]*)", 1))


def ip(message: Column) -> Column:
    return extract_or_null(message, r"IP: ([^,]*)", 1)


def remaining(message: Column) -> Column:
    return _int_part(message, "Remaining: ")


def latency_ms(message: Column) -> Column:
    return _int_part(message, "Total: ")


def endpoint_kind(url_col: Column) -> Column:
    """Kind of API endpoint named by a URL.

    The path after the host, with query string and trailing '/' removed, is cut
    into non-empty segments s0, s1, ...: /repos/o/n is 'repo', deeper repository
    paths give s3 ('issues', 'commits', ...); /users/u is 'user' and deeper user
    paths 'user_' + s2; the same for 'org'.  Anything else is 'other'.
    """
    path = F.regexp_replace(url_col, r"^[^/]*//[^/]*", "")
    path = strip_trailing_slashes(F.substring_index(path, "?", 1))
    segs = F.filter(F.split(path, "/", -1), lambda s: s != "")
    n = F.size(segs)
    s0 = F.get(segs, 0)
    s2 = F.get(segs, 2)
    s3 = F.get(segs, 3)
    kind = (
        F.when(url_col.isNull(), F.lit("other"))
        .when((s0 == "repos") & (n == 3), F.lit("repo"))
        .when((s0 == "repos") & (n >= 4), s3)
        .when((s0 == "users") & (n == 2), F.lit("user"))
        .when((s0 == "users") & (n >= 3), F.concat(F.lit("user_"), s2))
        .when((s0 == "orgs") & (n == 2), F.lit("org"))
        .when((s0 == "orgs") & (n >= 3), F.concat(F.lit("org_"), s2))
        .otherwise(F.lit("other"))
    )
    return kind
