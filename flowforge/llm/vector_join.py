"""Exact similarity join of embedding vectors by the pigeonhole principle on subspaces.

For unit vectors a cosine threshold is a limit on the squared distance. After a random rotation the vectors are
split into blocks of coordinates. If two vectors are within the limit, at least one block holds no more than
its proportional share of it. Each block is therefore joined on its own by a range join with that small radius,
over a grid on its first coordinates, and the candidates are verified on the whole vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowforge.llm.components import connected_components
from flowforge.llm.text_arrays import BASE, mix
from flowforge.llm.tiles import LINKED, TILE_ROWS, joined, tiles
from flowforge.session import scratch_dir
from flowforge.sources.tables import read_table

THRESHOLD = 0.98
#: Every subspace costs further copies of a vector, so there are only two.
BLOCKS = 2
CELL_RADII = 1.5
#: Vectors are compared as whole numbers, this many to the length of the vector.
STEPS = 32_000
#: Added to the radius of a cell, so that rounding never loses a candidate.
SLACK = 1e-9
#: Rounding bound of a squared distance between unit vectors in single precision.
SINGLE = 1e-5
#: Distances, and pairs with all their components, held at once inside a task.
DISTANCES, PAIRS = 1 << 22, 1 << 16
#: Rows of a tile at most, and pairs whose ends are sent to every task.
MOST_ROWS, FEW_PAIRS = 400_000, 1_000_000


def rotation(size: int) -> np.ndarray:
    """A fixed random orthogonal matrix."""
    return np.linalg.qr(np.random.default_rng(5).standard_normal((size, size)))[0]


def block_edges(size: int) -> np.ndarray:
    return np.linspace(0, size, min(BLOCKS, size) + 1).astype(int)


def rounded_units(vectors: np.ndarray) -> np.ndarray:
    """Rotated unit vectors in whole steps."""
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ rotation(vectors.shape[1])
    return np.rint(units * STEPS).astype(np.int16)


def limits(threshold: float, size: int) -> tuple[float, float]:
    """Squared distances of rounded vectors up to which they surely, and up to which they may, reach the threshold."""
    distance, error = np.sqrt(2 - 2 * threshold), np.sqrt(size) / STEPS + SLACK
    return max(distance - error, 0.0) ** 2, (distance + error) ** 2


def grid_copies(units: np.ndarray, limit: float) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For every block: its number, and row, cell and step of every copy of a vector.

    A vector lies in its home cell and, a step on, in the next ones if their edge is within the block's radius. Two
    vectors within the radius meet in the cell that is the larger of their home cells in each coordinate: the one
    that they have not both stepped to. Bit c of step tells of coordinate c.
    """
    edges = block_edges(units.shape[1])
    for block, (low, high) in enumerate(zip(edges, edges[1:])):
        radius = np.sqrt(limit * (high - low) / units.shape[1]) + SLACK
        width = CELL_RADII * radius
        place = units[:, low:min(low + 2, high)] / width
        home = np.floor(place).astype(np.int64)
        near = place - home >= 1 - radius / width - SLACK
        for step in np.ndindex(*(2,) * home.shape[1]):
            rows = np.flatnonzero((near | (np.array(step) == 0)).all(1))
            yield block, rows, home[rows] + np.array(step), np.full(len(rows), sum(s << c for c, s in enumerate(step)))


def _code(cells: np.ndarray) -> np.ndarray:
    """One number for a cell of up to two coordinates."""
    return cells @ np.array([1 << 20, 1])[:cells.shape[1]]


def similar_vectors(left: np.ndarray, right: np.ndarray | None, left_steps: np.ndarray, right_steps: np.ndarray,
                    block: int, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of rounded vectors of one cell that may reach the threshold, and whether they surely do, in portions.

    Without right, the pairs i < j of left. Each pair comes in one cell of one block only.
    """
    size = left.shape[1]
    sure, possible = limits(threshold, size)
    edges = block_edges(size)
    shares = possible * np.diff(edges) / size + SLACK

    def part(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        x = vectors[:, edges[block]:edges[block + 1]].astype(np.float32) / np.float32(STEPS)
        return x, (x * x).sum(1)

    a, squares_a = part(left)
    b, squares_b = (a, squares_a) if right is None else part(right)
    others = left if right is None else right
    rows = max(1, DISTANCES // max(1, len(b)))
    for at in range(0, len(a), rows):
        first = at if right is None else 0
        products = a[at:at + rows] @ b[first:].T
        products *= 2
        products -= squares_b[first:]
        found = np.flatnonzero(products >= (squares_a[at:at + rows] - np.float32(shares[block] + SINGLE))[:, None])
        i, j = found // products.shape[1] + at, found % products.shape[1] + first
        own = (left_steps[i] & right_steps[j]) == 0
        if right is None:
            own &= i < j
        i, j = i[own], j[own]
        for start in range(0, len(i), PAIRS):
            x, y = i[start:start + PAIRS], j[start:start + PAIRS]
            gaps = (left[x].astype(float) - others[y]) ** 2
            blocks = np.add.reduceat(gaps, edges[:-1], axis=1) / STEPS ** 2
            total = gaps.sum(1) / STEPS ** 2
            kept = (total <= possible) & (blocks[:, block] <= shares[block]) & (blocks[:, :block] > shares[:block]).all(1)
            yield x[kept], y[kept], total[kept] <= sure


def _exact_links(doubtful: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """LINKED for pairs (member, linked) that only the whole vectors decide."""
    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (batch.column(name).flatten().to_numpy().astype(float) for name in ("x", "y"))
            ends = np.cumsum(batch.column("x").value_lengths().to_numpy())
            starts = np.r_[0, ends[:-1]]
            if len(starts):
                dot, norm_x, norm_y = (np.add.reduceat(v, starts) for v in (x * y, x * x, y * y))
                similar = dot / (np.sqrt(norm_x) * np.sqrt(norm_y)) >= threshold
                yield batch.select(["member", "linked", "n", "m"]).filter(pa.array(similar))

    named = doubtful.select(F.explode(F.array("member", "linked")).alias("node")).distinct()
    if doubtful.count() <= FEW_PAIRS:  # then the other vectors need not move
        named = F.broadcast(named)
    classes = classes.join(named, "node", "left_semi")
    ends = [classes.select(F.col("node").alias(node), F.col("copies").alias(n), F.col("vector").alias(v))
            for node, n, v in (("member", "m", "x"), ("linked", "n", "y"))]
    pairs = doubtful.select("member", "linked").join(ends[0], "member").join(ends[1], "linked")
    exact = pairs.mapInArrow(decide, "member bigint, linked bigint, n bigint, m bigint")
    return exact.select(F.explode(F.array(
        F.struct("member", "linked", F.col("n").alias("links")),
        F.struct(F.col("linked").alias("member"), F.col("member").alias("linked"), F.col("m").alias("links")))).alias("_l")) \
        .select("_l.*")


def vector_links(classes: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Links between distinct vectors of one label and size, as LINKED.

    classes, a stored table, holds node (an integer that identifies the row), label_key, copies and vector, of finite
    components that are not all zero. Cells get rounded vectors, two bytes a component; the few pairs too close to
    the threshold for these are decided by the vectors themselves.
    """
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(3).value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                rounded = rounded_units(part.column(3).flatten().to_numpy().astype(float).reshape(-1, size))
                label = part.column(1).to_numpy().view(np.uint64) * np.uint64(BASE) + np.uint64(size)
                for block, rows, cell, step in grid_copies(rounded / STEPS, limits(threshold, size)[1]):
                    key = mix(mix(label[rows] + np.uint64(block)) + _code(cell).view(np.uint64)).view(np.int64)
                    head = np.stack([np.full(len(rows), block), step], 1).astype(np.int16)
                    data = np.ascontiguousarray(np.hstack([head, rounded[rows]]))
                    packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * size + 4), len(rows), [None, pa.py_buffer(data)])
                    taken = part.take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays([pa.array(key), taken.column(0), taken.column(2), packed.cast(pa.binary())],
                                                     ["cell", "node", "copies", "rounded"])

    def verify(table: pa.Table) -> pa.Table:
        crossed = table["i"][0].as_py() != table["j"][0].as_py()
        nodes, copies, cells, chunks = (table[name].to_numpy() for name in ("node", "copies", "cell", "chunk"))
        packed = table["rounded"].combine_chunks()
        order = np.lexsort((chunks, cells))
        links, group, doubtful = np.zeros(len(nodes), np.int64), np.arange(len(nodes)), []
        for rows in np.split(order, np.flatnonzero(np.diff(cells[order])) + 1):
            data = np.frombuffer(b"".join(packed.take(pa.array(rows)).to_pylist()), np.int16).reshape(len(rows), -1)
            block, steps, vectors = data[0, 0], data[:, 1], data[:, 2:]
            half = np.searchsorted(chunks[rows], chunks[rows[-1]]) if crossed else 0
            if crossed and not half:
                continue
            pairs = similar_vectors(vectors[:half] if crossed else vectors, vectors[half:] if crossed else None,
                                    steps[:half] if crossed else steps, steps[half:], block, threshold)
            for i, j, sure in pairs:
                i, j = rows[i], rows[half + j]
                doubtful.append((nodes[i[~sure]], nodes[j[~sure]]))
                i, j = i[sure], j[sure]
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                group = joined(group, i, j)
        some = links > 0
        ends = [np.concatenate([np.zeros(0, np.int64), *side]) for side in zip(*doubtful)] or [np.zeros(0, np.int64)] * 2
        return pa.table({"member": np.r_[nodes[some], ends[0]], "linked": np.r_[nodes[group[some]], ends[1]],
                         "links": pa.array(np.r_[links[some], ends[0]], mask=np.arange(some.sum() + len(ends[0])) >= some.sum())})

    spark = classes.sparkSession
    placed = classes.select("node", "label_key", "copies", "vector").mapInArrow(spread, "cell bigint, node bigint, copies bigint, rounded binary")
    # tiles grow with the table, so that vectors are not copied to more and more of them
    rows = min(max(TILE_ROWS, classes.count() // 8), MOST_ROWS)
    folder = scratch_dir(spark, "vector-links")
    tiles(placed, "cell", "node", rows).groupBy("tile", "i", "j").applyInArrow(verify, LINKED).write.parquet(folder)
    found = spark.read.schema(LINKED).parquet(folder)
    return found.filter("links IS NOT NULL").unionAll(_exact_links(found.filter("links IS NULL"), classes, threshold))


def join_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Groups of similar vectors: vec_id, n_links, component_id, kept for every row of vectors.

    vectors holds vec_id, embedding and label. Rows of equal label are linked if their cosine in double
    precision is at least the threshold. component_id is the smallest vec_id reachable by links, the row's own
    included, and kept says whether that is the row. Rows with a null label, a null or zero vector or one with
    null or non-finite components link with nothing, nor do vectors of different sizes. Repeated rows are
    linked copies.
    """
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists(values, lambda x: x != 0), F.lit(False))
    single = vectors.schema["embedding"].dataType.simpleString() == "array<float>"  # half as wide, and as exact
    rows = vectors.select("vec_id", "label", (F.col("embedding") if single else values).alias("vector"),
                          F.when(usable, F.xxhash64("label", values)).alias("node"))
    classes = rows.filter(F.col("node").isNotNull()).groupBy("node").agg(
        F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"),
        F.xxhash64(F.first("label")).alias("label_key"))
    folder = scratch_dir(vectors.sparkSession, "vectors")
    classes.write.parquet(f"{folder}/classes")
    classes = vectors.sparkSession.read.parquet(f"{folder}/classes")
    vector_links(classes, threshold).write.parquet(f"{folder}/links")
    links = vectors.sparkSession.read.parquet(f"{folder}/links")

    counts = links.groupBy(F.col("member").alias("node")).agg(F.sum("links").alias("links"))
    grouped = (classes.select("node", "first", "copies").join(connected_components(links, "member", "linked"), "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    least = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = (grouped.join(least, "component").join(counts, "node", "left")
             .select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (rows.select("vec_id", "node").join(named, "node", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """join_vectors over the embeddings table."""
    return join_vectors(read_table(spark, data_dir, "embeddings"))
