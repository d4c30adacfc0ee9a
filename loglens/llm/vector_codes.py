"""Short codes for embedding vectors: product quantization with exact arithmetic.

Vectors are cut into equal parts and every part is written as the index of the
nearest entry of that part's codebook.  The codebooks are learned from all vectors
in a few rounds of assigning and averaging.

Most parts keep their entry from one round to the next, and bounds tell which ones
must.  Each part carries an upper bound on the distance to its own entry and a lower
bound on the distance to any other one, each with the round it was measured in.  As
all past codebooks are kept, a bound is moved by the *net* distance that an entry has
travelled since that round, which is never more, and mostly less, than the sum of its
steps.  Only parts whose bounds overlap are compared with the entire codebook again.
Distances are squared integers, so results don't depend on how the work is split.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.staging import discard, join_groups, staged
from loglens.sources.tables import table_path

PARTS, ENTRIES, ROUNDS = 4, 256, 4
SCALE = 1024
# Vectors with a larger component can't be held exactly; they count as not finite.
LARGEST = float(2**18)
# Slack that keeps bounds safe although they are stored with 24 bits.
SLACK = 1e-6

#: Per part: own entry, upper bound and lower bound, and the round of each bound.
STATE = np.dtype([("code", "u1"), ("upper", "<f4"), ("upper_at", "u1"), ("lower", "<f4"), ("lower_at", "u1")])


def squared_distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two integer matrices."""
    largest = max(np.abs(x).max(initial=0), np.abs(entries).max(initial=0))
    # doubles hold whole numbers below 2**53 exactly and multiply much faster
    kind = np.float64 if 4 * int(largest) ** 2 * x.shape[1] < 2**53 else np.int64
    x, entries = x.astype(kind), entries.astype(kind)
    return (x * x).sum(1)[:, None] - 2 * (x @ entries.T) + (entries * entries).sum(1)


def _own_distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((x.astype(np.int64) - entries) ** 2).sum(1)


def assign(x: np.ndarray, history: list[np.ndarray], state: np.ndarray) -> int:
    """Move ``state`` of the rows of ``x`` on to the last codebook of ``history``.

    Ties go to the lower entry.  Returns how many rows were compared with all entries.
    """
    now, at = history[-1], len(history) - 1
    rows = np.arange(len(x))
    if at:
        moved = np.sqrt([((now - old) ** 2).sum(1) for old in history[:-1]] + [np.zeros(len(now))])
        farthest = moved.argmax(1)
        others = np.repeat(moved.max(1)[:, None], len(now), axis=1)  # the largest move of any other entry
        rest = moved.copy()
        rest[np.arange(at + 1), farthest] = 0
        others[np.arange(at + 1), farthest] = rest.max(1)

        code = state["code"]
        lower = (state["lower"] - others[state["lower_at"], code]) * (1 - SLACK) - SLACK
        upper = (state["upper"] + moved[state["upper_at"], code]) * (1 + SLACK) + SLACK
        rows = np.flatnonzero(upper >= lower)
        own = np.sqrt(_own_distances(x[rows], now[code[rows]]))
        state["upper"][rows], state["upper_at"][rows] = own, at
        rows = rows[own * (1 + SLACK) + SLACK >= lower[rows]]
    for start in range(0, len(rows), 4096):
        some = rows[start : start + 4096]
        distance = squared_distances(x[some], now)
        nearest = distance.argmin(1)
        each = np.arange(len(some))
        state["code"][some], state["upper"][some] = nearest, np.sqrt(distance[each, nearest])
        distance = distance.astype(np.float64)
        distance[each, nearest] = np.inf
        state["lower"][some] = np.sqrt(distance.min(1))
        state["upper_at"][some] = state["lower_at"][some] = at
    return len(rows)


def _filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch for batch in batches if batch.num_rows)


def _matrix(column: pa.Array, kind) -> np.ndarray:
    """Binary values of equal length as the rows of a matrix."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), dtype=kind).reshape(len(values), -1)


def _binary(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in np.ascontiguousarray(matrix)], type=pa.binary())


def _whole_numbers(width: int):
    """Vectors as whole numbers, filled up with zeros to ``width`` components."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _filled(batches):
            vectors = batch.column("_vector")
            lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
            flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False) * SCALE).astype("<i4")
            x = np.zeros((len(lengths), width), dtype="<i4")
            x[np.arange(width) < lengths[:, None]] = flat
            state = np.zeros((len(x), PARTS), dtype=STATE)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], _binary(x), _binary(state)], [*batch.schema.names[:-1], "_x", "_state"])

    return convert


def _assigned(rows: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """``rows`` with their state moved on to the last codebooks of ``history``."""

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _filled(batches):
            x = _matrix(batch.column("_x"), "<i4").reshape(batch.num_rows, PARTS, -1)
            state = _matrix(batch.column("_state"), STATE).copy()
            for part in range(PARTS):
                assign(x[:, part], [books[part] for books in history], state[:, part])
            yield batch.set_column(batch.schema.get_field_index("_state"), "_state", _binary(state))

    return rows.mapInArrow(move, rows.schema)


def _averages(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: every entry the mean of its parts, rounded down.

    Each task adds up its vectors; what reaches the driver has the size of the
    codebooks, whatever the number of vectors.
    """
    parts, entries, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), dtype=np.int64)
        for batch in _filled(batches):
            x = _matrix(batch.column("_x"), "<i4").reshape(batch.num_rows, parts, -1)
            code = _matrix(batch.column("_state"), STATE)["code"]
            for part in range(parts):
                order = np.argsort(code[:, part], kind="stable")
                used, starts = np.unique(code[order, part], return_index=True)
                if len(used):
                    total[part, used, :width] += np.add.reduceat(x[order, part].astype(np.int64), starts, axis=0)
                    total[part, used, width] += np.diff([*starts, len(order)])
        flat = total.ravel()
        used = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(flat[used], pa.int64())], ["at", "n"])

    sums = rows.select("_x", "_state").mapInArrow(add, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(parts * entries * (width + 1), dtype=np.int64)
    total[sums["at"].to_numpy(dtype=np.int64)] = sums["n"].to_numpy(dtype=np.int64)
    total = total.reshape(parts, entries, width + 1)
    count = total[:, :, width:]
    return np.where(count > 0, total[:, :, :width] // np.maximum(count, 1), books)


def _coded(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """The code of every vector and its squared distance to what the code stands for."""

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _filled(batches):
            x = _matrix(batch.column("_x"), "<i4").reshape(batch.num_rows, PARTS, -1)
            code = np.ascontiguousarray(_matrix(batch.column("_state"), STATE)["code"])
            error = sum((_own_distances(x[:, p], books[p][code[:, p]]) for p in range(PARTS)), np.zeros(len(x), dtype=np.int64))
            kept = batch.drop_columns(["_x", "_state"])
            yield pa.RecordBatch.from_arrays([*kept.columns, _binary(code), pa.array(error, pa.int64())], [*kept.schema.names, "code", "error"])

    names = [f for f in rows.schema.fields if f.name not in ("_x", "_state")]
    schema = type(rows.schema)(names).add("code", "binary").add("error", "long")
    return rows.mapInArrow(finish, schema)


def learn_codes(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", carry: list[str] | None = None) -> tuple[DataFrame, np.ndarray]:
    """Codes of all ``vectors`` and the codebooks (part, entry, component).

    The first gives ``key``, the columns to ``carry``, ``code`` (one byte a part) and
    ``error``, the squared distance between the vector's whole numbers (components
    times 1024, rounded down) and its entries.  Rows are left out whose vector is
    null or holds a component that is null, not finite, or 2**18 or more in size.
    Shorter vectors count as filled up with zeros.  The codebooks start from the rows
    with the smallest keys (null last, then by vector), so repeated keys count as
    rows of their own; fewer rows than entries make smaller codebooks.  Other columns
    are ignored.
    """
    spark = vectors.sparkSession
    usable = F.coalesce(F.forall(F.col(vector), lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False))), F.lit(False))
    rows = vectors.filter(usable).select(key, *(carry or []), F.col(vector).cast("array<double>").alias("_vector"))
    longest = rows.agg(F.max(F.size("_vector"))).first()[0] or 0
    width = max(1, -(-longest // PARTS)) * PARTS
    seeds = rows.orderBy(F.col(key).asc_nulls_last(), "_vector").limit(ENTRIES).select("_vector").collect()
    first = np.zeros((len(seeds), width), dtype=np.int64)
    for row, seed in zip(first, seeds):
        row[: len(seed[0])] = np.floor(np.array(seed[0]) * SCALE)
    history = [first.reshape(len(seeds), PARTS, width // PARTS).swapaxes(0, 1)]

    fields = [f for f in rows.schema.fields if f.name != "_vector"]
    schema = type(rows.schema)(fields).add("_x", "binary").add("_state", "binary")
    numbers = rows.mapInArrow(_whole_numbers(width), schema)
    if not seeds:
        return _coded(numbers, history[0]), history[0]
    state = staged(_assigned(numbers, history), "vector-codes")
    for _ in range(ROUNDS):
        history.append(_averages(state, history[-1]))
        previous, state = state, staged(_assigned(state, history), "vector-codes")
        discard(previous)
    return _coded(state, history[-1]), history[-1]


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, the error of all those with its label, and
    the digest of the codebooks."""
    codes, books = learn_codes(spark.read.parquet(table_path(data_dir, "embeddings")), carry=["label"])
    labelled = staged(codes.select("*", F.struct(F.col("label").isNull(), F.coalesce(F.col("label").cast("string"), F.lit(""))).alias("_group")), "vector-errors")
    totals = staged(labelled.groupBy("_group").agg(F.sum("error").alias("label_error"), F.count("*").alias("_rows")), "vector-labels")
    return join_groups(labelled, totals, ["_group"], "_rows", ["vec_id", "code"]).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")
    )
