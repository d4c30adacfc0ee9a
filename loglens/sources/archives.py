"""Decompression of archived log files stored as binary rows.

Spark has no expression that inflates a binary column, so each archive is
decoded inside a ``mapInPandas`` task: rows of the ``log_archive`` table are
spread over tasks by the Parquet scan, and every task streams through its
archives with the standard-library codecs.  An archive is validated in full
before any of its lines is emitted, so a file cut short contributes no lines.
Input Arrow batches are bounded by ``spark.sql.execution.arrow.maxBytesPerBatch``
and output is emitted in bounded batches, so no archive is held as a whole.
"""

from __future__ import annotations

import bz2
import codecs
import sys
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Codec named by the file extension.
CODEC_BY_EXTENSION = {".gz": "gzip", ".bz2": "bzip2"}

DECODED_SCHEMA = (
    "path string, codec string, ok boolean, error string, n_lines bigint, line_no bigint, raw string"
)
_CHUNK = 1 << 20
_OUT_ROWS = 8192


def codec_of(path: Column) -> Column:
    expr = None
    for ext, codec in CODEC_BY_EXTENSION.items():
        cond = path.endswith(ext)
        expr = F.when(cond, F.lit(codec)) if expr is None else expr.when(cond, F.lit(codec))
    return expr


def _decompressor(codec: str):
    if codec == "gzip":
        return zlib.decompressobj(wbits=31)
    if codec == "bzip2":
        return bz2.BZ2Decompressor()
    raise ValueError(f"unknown codec {codec!r}")


def _inflate(content: bytes, codec: str) -> Iterator[bytes]:
    """Decompressed chunks of every concatenated member; raises if the data is
    cut short, corrupt or followed by garbage."""
    data = memoryview(content)
    if len(data) == 0:
        raise EOFError("empty file")
    while True:
        dec = _decompressor(codec)
        pos = 0
        while not dec.eof:
            if pos >= len(data):
                raise EOFError("compressed data ended before the end-of-stream marker")
            piece = data[pos:pos + _CHUNK]
            pos += len(piece)
            out = dec.decompress(piece)
            if out:
                yield out
        rest = dec.unused_data + bytes(data[pos:])
        if not rest:
            return
        data = memoryview(rest)


def _lines(content: bytes, codec: str) -> Iterator[str]:
    """Lines of the decompressed UTF-8 text split on '\\n'; a final empty piece
    after the last newline is not a line, one trailing '\\r' is dropped."""
    decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
    pending = ""
    for chunk in _inflate(content, codec):
        pending += decoder.decode(chunk)
        *complete, pending = pending.split("\n")
        for line in complete:
            yield line[:-1] if line.endswith("\r") else line
    pending += decoder.decode(b"", final=True)
    if pending:
        yield pending[:-1] if pending.endswith("\r") else pending


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, codec, content in zip(batch["path"], batch["codec"], batch["content"]):
            ok, error, n = False, None, 0
            if codec is None:
                error = "unknown codec"
            else:
                try:
                    n = sum(1 for _ in _lines(content, codec))
                    ok = True
                except Exception as exc:  # any decoding failure sets the archive aside
                    error = f"{type(exc).__name__}: {exc}"
            yield pd.DataFrame({
                "path": [path], "codec": [codec], "ok": [ok], "error": [error],
                "n_lines": [n if ok else 0], "line_no": [None], "raw": [None],
            })
            if not ok or n == 0:
                continue
            buf, line_no = [], 0
            for line in _lines(content, codec):
                line_no += 1
                buf.append((line_no, line))
                if len(buf) >= _OUT_ROWS:
                    yield _line_frame(path, codec, buf)
                    buf = []
            if buf:
                yield _line_frame(path, codec, buf)


def _line_frame(path: str, codec: str, rows: list[tuple[int, str]]) -> pd.DataFrame:
    nos, texts = zip(*rows)
    k = len(rows)
    return pd.DataFrame({
        "path": [path] * k, "codec": [codec] * k, "ok": [True] * k, "error": [None] * k,
        "n_lines": [None] * k, "line_no": list(nos), "raw": list(texts),
    })


def decode_archives(log_archive: DataFrame) -> DataFrame:
    """Status rows (line_no NULL: codec, ok, error, n_lines) for every archive,
    plus one row per line (line_no, raw) of the archives that decode fully."""
    # Ship this module's code with the task so executors need not have the
    # package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    src = log_archive.select("path", codec_of(F.col("path")).alias("codec"), "content")
    return src.mapInPandas(_decode_batches, DECODED_SCHEMA)


def archive_status(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("line_no").isNull()).select("path", "codec", "ok", "error", "n_lines")


def archive_lines(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("line_no").isNotNull()).select("path", "line_no", "raw")
