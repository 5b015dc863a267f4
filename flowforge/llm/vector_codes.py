"""Compression of vectors to short codes, one byte for each of a vector's parts.

Every part position has a codebook of a few entries, fitted by rounds of assigning all parts to their nearest
entry and moving the entries to the mean of their parts. Most parts keep their entry from round to round, and
distance bounds show it without comparing all entries: for every group of entries a part remembers how near the
nearest of them was and in which round that was measured. As the history of all codebooks is kept, a bound shrinks
only by how far its entries are now from where they stood then, not by the sum of their steps since. A part is
compared with the entries of the groups whose bound fails, and with no others. All values are integers, so results
do not depend on the order of rows.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowforge.session import scratch_dir
from flowforge.sources.tables import read_table

PARTS = 16
ENTRIES = 64
GROUPS = 8
ROUNDS = 2
SCALE = 256
ROWS_AT_ONCE = 4096
#: Kept between rounds: the assigned entry of each part, and distance bound and round of each part and group.
STATE = (("entries", np.uint8), ("bounds", np.uint16), ("rounds", np.uint8))
FIELDS = "vec_id {id}, label {label}, whole array<int>, entries binary, bounds binary, rounds binary, error bigint"


def entry_groups(book: np.ndarray) -> np.ndarray:
    """Group of every entry of a first codebook; entries of a group lie near each other."""
    centred = book - book.mean(0)
    axis = np.linalg.eigh(centred.T @ centred)[1][:, -1]
    groups = np.empty(len(book), np.int64)
    groups[np.argsort(centred @ axis, kind="stable")] = np.arange(len(book)) * GROUPS // len(book)
    return groups


def _squares(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of whole numbers, which doubles hold exactly."""
    return (parts ** 2).sum(1)[:, None] + (entries ** 2).sum(1) - 2 * parts @ entries.T


def _rounded_down(squares: np.ndarray) -> np.ndarray:
    return np.minimum(np.sqrt(squares), 65535).astype(np.uint16)


def reassign(parts: np.ndarray, entries: np.ndarray, bounds: np.ndarray, rounds: np.ndarray,
             history: list[np.ndarray], groups: np.ndarray) -> int:
    """Move the parts of one position to the nearest entry of the latest codebook, the first of equally near ones.

    bounds holds, by part and group, a distance that no entry of the group but the assigned one was within, in the
    codebook of the round in rounds. entries, bounds and rounds are updated in place. Returns how many distances
    to entries other than the assigned ones were computed.
    """
    book, now, compared = history[-1], len(history) - 1, 0
    members = [np.flatnonzero(groups == g) for g in range(GROUPS)]
    moved = np.zeros((len(history), GROUPS))
    for i, earlier in enumerate(history):
        np.maximum.at(moved[i], groups, np.sqrt(((book - earlier) ** 2).sum(1)))
    least = ((parts - book[entries]) ** 2).sum(1)
    # distances are rounded up by one, far more than the error of a square root
    failed = np.sqrt(least)[:, None] + 1 >= bounds - moved[rounds, np.arange(GROUPS)]
    before = entries.astype(np.int64)
    best = before.copy()
    seen = []
    for g, own in enumerate(members):
        rows = np.flatnonzero(failed[:, g])
        if not len(rows) or not len(own):
            continue
        squares = _squares(parts[rows], book[own])
        compared += squares.size
        at = squares.argmin(1)
        low = squares[np.arange(len(rows)), at]
        squares[np.arange(len(rows)), at] = np.inf
        seen.append((g, rows, own[at], low, squares.min(1)))
        nearer = (low < least[rows]) | ((low == least[rows]) & (own[at] < best[rows]))
        best[rows[nearer]], least[rows[nearer]] = own[at[nearer]], low[nearer]
    for g, rows, first, low, second in seen:
        bounds[rows, g] = _rounded_down(np.where(best[rows] == first, second, low))
        rounds[rows, g] = now
    left = np.flatnonzero((best != before) & ~failed[np.arange(len(parts)), groups[before]])
    for g in np.unique(groups[before[left]]):  # the entry given up counts for its group's bound again
        rows = left[groups[before[left]] == g]
        squares = _squares(parts[rows], book[members[g]])
        compared += squares.size
        bounds[rows, g], rounds[rows, g] = _rounded_down(squares.min(1)), now
    entries[:] = best
    return compared


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for at in range(0, batch.num_rows, ROWS_AT_ONCE):
        yield batch.slice(at, ROWS_AT_ONCE)


def _parts(column: pa.Array, parts: int) -> np.ndarray:
    """Equally long lists as their parts, by part, row and position."""
    return column.flatten().to_numpy().astype(float).reshape(len(column), parts, -1).transpose(1, 0, 2)


def first_codebooks(rows: DataFrame, parts: int, entries: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids, by part, entry and position."""
    first = rows.orderBy("vec_id", "whole").limit(entries).select("whole").toArrow()["whole"]
    return _parts(first.combine_chunks(), parts)


def mean_codebooks(assigned: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry moved to the mean of its parts, rounded down; entries without parts stay."""
    parts, entries, size = books.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * entries, size), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            for rows in _slices(batch):
                codes = np.frombuffer(b"".join(rows.column(1).to_pylist()), np.uint8).reshape(-1, parts)
                at = codes.T + np.arange(parts)[:, None] * entries
                np.add.at(sums, at, _parts(rows.column(0), parts).astype(np.int64))
                np.add.at(counts, at, 1)
        used = np.flatnonzero(counts)
        ends = np.arange(len(used) + 1, dtype=np.int32) * size
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(counts[used]), pa.ListArray.from_arrays(ends, sums[used].ravel())],
            ["entry", "parts", "sums"])

    partial = assigned.select("whole", "entries").mapInArrow(totals, "entry bigint, parts bigint, sums array<bigint>")
    summed = partial.groupBy("entry").agg(F.sum("parts").alias("parts"),
                                          *[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(size)])
    moved = books.reshape(-1, size).copy()
    for entry, count, *sums in summed.collect():
        moved[entry] = [s // count for s in sums]
    return moved.reshape(books.shape)


def assign(rows: DataFrame, history: list[np.ndarray], groups: np.ndarray) -> DataFrame:
    """rows with every part's nearest entry of the latest codebooks, as FIELDS.

    Before the first round, rows holds vec_id, label and whole only.
    """
    parts = len(groups)
    known = "entries" in rows.columns
    shared = rows.sparkSession.sparkContext.broadcast((history, groups))
    ids, labels = (rows.schema[c].dataType.simpleString() for c in ("vec_id", "label"))

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books, groups = shared.value
        for batch in batches:
            for given in _slices(batch):
                count = given.num_rows
                if known:
                    state = [np.frombuffer(b"".join(given.column(i).to_pylist()), kind).reshape(count, parts, -1).copy()
                             for i, (_, kind) in enumerate(STATE, start=3)]
                else:  # bounds of zero fail for every group
                    state = [np.zeros((count, parts, width), kind) for width, (_, kind) in zip((1, GROUPS, GROUPS), STATE)]
                entries, bounds, rounds = state
                error = np.zeros(count)
                for p, values in enumerate(_parts(given.column(2), parts)):
                    reassign(values, entries[:, p, 0], bounds[:, p], rounds[:, p], [b[p] for b in books], groups[p])
                    error += ((values - books[-1][p][entries[:, p, 0]]) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays(
                    [*given.columns[:3], *(pa.array([row.tobytes() for row in x]) for x in state),
                     pa.array(error.astype(np.int64))],
                    ["vec_id", "label", "whole", "entries", "bounds", "rounds", "error"])

    return rows.mapInArrow(move, FIELDS.format(id=ids, label=labels))


def whole_vectors(vectors: DataFrame, parts: int) -> DataFrame:
    """vec_id, label and whole, the components as whole numbers, of all usable rows."""
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.filter(F.coalesce(finite, F.lit(False)))
    sizes = [row[0] for row in usable.select(F.size("embedding")).distinct().limit(2).collect()]
    if len(sizes) > 1 or (sizes and (sizes[0] == 0 or sizes[0] % parts)):
        raise ValueError(f"vectors need one length that {parts} divides, found {sizes}")
    largest = math.floor(2 ** 25 / math.sqrt(max([*sizes, parts]) / parts))
    whole = F.transform(values, lambda x: F.greatest(F.least(F.floor(x * SCALE), F.lit(largest)), F.lit(-largest)).cast("int"))
    return usable.select("vec_id", "label", whole.alias("whole"))


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Codes of all usable rows of vectors (vec_id, embedding, label): vec_id, code, error, label_error, codebooks_sha256.

    Components count as floor(256 * x). code has two hex digits for the entry of each part, error is the squared
    distance to the coded vector, label_error its sum over all rows of equal label (nulls are one label). Rows with
    a null vector, or one with null or non-finite components, are left out; the others must have one length that
    `parts` divides, else the job fails. Codebooks start as the vectors of the smallest vec_ids; with fewer rows
    than `entries` (at most 256) they are that much smaller. Components are held within a range in which squared
    distances are exact, for parts of 4 within 65,536 either way. Repeated rows stay; an empty table gives an
    empty result.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, parts)
    folder = scratch_dir(spark, "codes")
    first = first_codebooks(rows, parts, entries) if not rows.isEmpty() else np.zeros((parts, 1, 1))
    history, groups = [first], np.array([entry_groups(book) for book in first])
    for number in range(rounds + 1):
        assign(rows, history, groups).write.parquet(f"{folder}/{number}")
        rows = spark.read.parquet(f"{folder}/{number}")
        if number < rounds:
            history.append(mean_codebooks(rows, history[-1]))
    components = ",".join(map(str, history[-1].astype(np.int64).ravel().tolist()))
    by_label = rows.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return (rows.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", F.lower(F.hex("entries")).alias("code"), "error", "label_error",
                    F.lit(hashlib.sha256(components.encode()).hexdigest()).alias("codebooks_sha256")))


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """compress_vectors over the embeddings table."""
    return compress_vectors(read_table(spark, data_dir, "embeddings"))
