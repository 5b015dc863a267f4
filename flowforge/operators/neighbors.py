"""Exact k-nearest-neighbour join and the kNN vote.

Spark has no exact neighbour join, so it is built from table joins on regions of the feature space:

* a tree of cuts, fitted on a bounded sample of the training rows, splits the space into regions of some ten
  thousand training rows each, separately for every group;
* every query first meets the training rows of its own region, which bounds how far its k-th neighbour can be;
* queries whose bound reaches over a cut are sent to the regions behind it, with the bound; most are sent nowhere.

A small training side, by its counted rows, is broadcast instead.

Training rows stay in their region: they are copied only where one region has more queries than a task should hold,
and only as often as that region needs. Distances are exact (computed from differences), ties go to the lower
training id, and self matches can be excluded by id.

Searches that differ only in scaling and in the part of the training rows they leave out, such as the folds of a
cross-validation, are views of one table: rows are scaled where they meet, so the table is dealt out once for all of them.
"""

from __future__ import annotations

import math
import sys
import time
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowforge.session import scratch_dir

# The kernels travel with the task, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

METRICS = ("euclidean", "manhattan", "minkowski")
NEIGHBOR_SCHEMA = "query_id long, rank int, train_id long, train_label int, distance double"
REGION_ROWS = 1 << 15            # training rows a region has at most, if cuts split them evenly
SMALL_ROWS = 1 << 16             # so few training rows are sent to every task instead
MAX_REGIONS = 16384              # regions of all groups together; beyond that they hold more rows
SAMPLE_PER_REGION = 32           # training rows behind every cut
SPREAD_ROWS = 1024               # of them, those that tell along which feature to cut
BLOCK_ROWS = 50_000              # rows of either side that meet in one task
LEAF_ROWS = 128                  # training rows compared at once inside a task
QUERIES_AT_ONCE = 4096           # queries whose further regions a task looks up at once
PAIRS_AT_ONCE = 1 << 19          # queries and regions they reach that a task holds at once
TILE_CELLS = 1 << 16             # distances held at once inside a task: they should fit into a core's cache
ROUNDING = 1e-12                 # relative rounding bound of a screened score

FOUND = "array<struct<distance: double, train_id: bigint, train_label: int>>"


@dataclass(frozen=True)
class View:
    """How a search sees the training rows: without those of one part, and all features as (x - center) / scale."""
    left_out: int
    center: np.ndarray
    scale: np.ndarray

    def see(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.center) / self.scale

    def cuts(self, cuts: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return cuts[0], (cuts[1] - self.center[cuts[0]]) / self.scale[cuts[0]]

    def boxes(self, boxes: dict) -> dict:
        # scaling keeps the order of values, so a box of rows stays their box
        return {r: (self.see(low), self.see(high)) for r, (low, high) in boxes.items()}


def exact_distances(a: np.ndarray, b: np.ndarray, metric: str, p: float = 2.0) -> np.ndarray:
    gap = np.abs(a - b)
    if metric == "manhattan":
        return gap.sum(axis=-1)
    if metric == "euclidean":
        return np.sqrt((gap * gap).sum(axis=-1))
    return (gap ** p).sum(axis=-1) ** (1.0 / p)


def _scores(a: np.ndarray, b: np.ndarray, metric: str, p: float) -> tuple[np.ndarray, np.ndarray]:
    """A value for every pair that grows with the distance, and how far rounding may move a row's values."""
    if metric == "euclidean":
        squares_a, squares_b = (a * a).sum(1), (b * b).sum(1)
        out = a @ (-2.0 * b.T)
        out += squares_b
        out += squares_a[:, None]
        return out, ROUNDING * (squares_a + squares_b.max())
    sizes = np.abs(a).sum(1) + np.abs(b).sum(1).max()
    single = metric == "manhattan" and sizes.max() < 1e30
    kind = np.float32 if single else np.float64
    out, gap = np.zeros((len(a), len(b)), kind), np.empty((len(a), len(b)), kind)
    for column_a, column_b in zip(a.T.astype(kind), b.T.astype(kind, order="C")):
        np.abs(np.subtract(column_a[:, None], column_b, out=gap), out=gap)
        out += gap if metric == "manhattan" else gap ** p
    if single:  # half as many bytes to go through; every step may round by the sizes of both rows
        return out, (a.shape[1] + 2) * np.finfo(kind).eps * sizes + 1e-40
    return out, ROUNDING * out.max(1)


def _scan(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int, metric: str, p: float,
          exclude_self: bool, farthest: bool, reach: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """nearest_rows by comparing every query with every row; rows are sorted by id."""
    centre = rows.mean(0)
    local = rows - centre
    power = {"euclidean": 2.0, "manhattan": 1.0}.get(metric, p)
    sign = -1.0 if farthest else 1.0
    out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    step = max(1, TILE_CELLS // len(rows))
    for at in range(0, len(queries), step):
        tile = queries[at:at + step]
        scores, slack = _scores(tile - centre, local, metric, p)
        if farthest:
            scores *= sign
        if exclude_self:
            place = np.minimum(np.searchsorted(ids, query_ids[at:at + step]), len(ids) - 1)
            own = np.flatnonzero(ids[place] == query_ids[at:at + step])
            scores[own, place[own]] = np.inf
        bound = np.full(len(tile), np.inf) if reach is None else reach[at:at + step] ** power
        if k < len(rows) and not np.isfinite(bound).all():
            bound = np.minimum(bound, np.partition(scores, k - 1, axis=1)[:, k - 1])
        most = np.nextafter((bound + slack).astype(scores.dtype), np.inf, dtype=scores.dtype)
        query, row = np.nonzero((scores <= most[:, None]) & (scores < np.inf))
        distance = exact_distances(tile[query], rows[row], metric, p)
        first = _first_k(query, sign * distance, row, k)
        out.append((query[first] + at, row[first], distance[first]))
    return tuple(np.concatenate(x) for x in zip(*out))


def _first_k(query: np.ndarray, key: np.ndarray, tie: np.ndarray, k: int) -> np.ndarray:
    """Indices of every query's k entries with the smallest keys, in order."""
    order = np.lexsort((tie, key, query))
    query = query[order]
    return order[np.arange(len(query)) - np.searchsorted(query, query) < k]


def nearest_rows(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int,
                 metric: str = "euclidean", p: float = 2.0, exclude_self: bool = False, farthest: bool = False,
                 reach: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of the query, index of the row and distance of each query's k nearest (or farthest) rows.

    Ordered by query, distance and id. With `reach`, rows farther than that from a query may be left out. Many rows
    are searched like the whole table: by regions, each query first in its own.
    """
    if not len(queries) or not len(rows):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    by_id = np.argsort(ids, kind="stable")
    rows, ids = rows[by_id], ids[by_id]
    args = (k, metric, p, exclude_self, farthest)
    depth = max(0, math.ceil(math.log2(len(rows) / LEAF_ROWS)))
    if farthest or depth < 2:
        query, row, distance = _scan(queries, query_ids, rows, ids, *args, reach)
        return query, by_id[row], distance
    cuts = fit_cuts(rows, depth)
    leaf = regions_reached(cuts, rows)[1]
    order = np.argsort(leaf, kind="stable")
    starts = np.searchsorted(leaf[order], np.arange(2 ** depth + 1))
    boxes = box_sides({r: (rows[order[a:b]].min(0), rows[order[a:b]].max(0))
                       for r, (a, b) in enumerate(zip(starts, starts[1:])) if b > a}, 2 ** depth)
    out = []

    def search(which: np.ndarray, leaves: np.ndarray, limit: np.ndarray | None) -> None:
        by_leaf = np.argsort(leaves, kind="stable")
        edges = np.searchsorted(leaves[by_leaf], np.arange(2 ** depth + 1))
        for r in np.flatnonzero(np.diff(edges)):
            q, members = which[by_leaf[edges[r]:edges[r + 1]]], order[starts[r]:starts[r + 1]]
            if len(members):
                a, b, distance = _scan(queries[q], query_ids[q], rows[members], ids[members], *args,
                                       None if limit is None else limit[q])
                out.append((q[a], members[b], distance))

    home = regions_reached(cuts, queries)[1]
    if reach is None:
        search(np.arange(len(queries)), home, None)
        reach = np.full(len(queries), np.inf)
        for query, _, distance in out:
            last = np.flatnonzero(np.arange(len(query)) - np.searchsorted(query, query) == k - 1)
            reach[query[last]] = distance[last]
        searched = home
    else:
        searched = np.full(len(queries), -1)
    by_home = np.argsort(home, kind="stable")
    for at in range(0, len(queries), QUERIES_AT_ONCE):
        for which, leaves in touched(cuts, boxes, queries, reach, by_home[at:at + QUERIES_AT_ONCE], metric, p):
            new = leaves != searched[which]
            search(which[new], leaves[new], reach)
    query, row, distance = (np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64),) * 2 + (np.zeros(0),)
    first = _first_k(query, distance, row, k)
    return query[first], by_id[row[first]], distance[first]


def fit_cuts(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """A binary tree of cuts through the feature space, as dimension and place of each; its leaves are the regions.

    Cuts go where most rows are spread widest. A few far values do not count, as they would in a deviation: cuts through
    features in which most rows are close together send most queries over them.
    """
    dims, cuts = np.zeros(2 ** depth - 1, np.int64), np.full(2 ** depth - 1, np.inf)
    parts = {0: sample}
    for node in range(len(dims)):
        part = parts.pop(node)
        if len(part):
            some = part[::math.ceil(len(part) / SPREAD_ROWS)]
            low, high = np.quantile(some, [0.1, 0.9], axis=0)
            dims[node] = (high - low if (high > low).any() else part.std(0)).argmax()
            values = part[:, dims[node]]
            cuts[node] = np.median(values)
            if cuts[node] == values.max() > values.min():
                cuts[node] = values[values < cuts[node]].max()
        above = part[:, dims[node]] > cuts[node]
        parts[2 * node + 1], parts[2 * node + 2] = part[~above], part[above]
    return dims, cuts


def regions_reached(cuts: tuple[np.ndarray, np.ndarray], rows: np.ndarray,
                    reach: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray] | None:
    """Pairs (row, region) of the regions that hold a row or, given how far it reaches, that it may touch.

    None if several rows reach more than PAIRS_AT_ONCE regions together.
    """
    dims, places = cuts
    which, node = np.arange(len(rows)), np.zeros(len(rows), np.int64)
    for _ in range(len(dims).bit_length()):
        gap = rows[which, dims[node]] - places[node]
        near = 2 * node + 1 + (gap > 0)
        if reach is not None:
            over = np.flatnonzero(np.abs(gap) <= reach[which] * (1 + 1e-9))
            which = np.r_[which, which[over]]
            near = np.r_[near, 4 * node[over] + 3 - near[over]]
            if len(near) > PAIRS_AT_ONCE and len(rows) > 1:
                return None
        node = near
    return which, node - len(dims)


def box_sides(boxes: dict[int, tuple[np.ndarray, np.ndarray]], regions: int) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest corner of every region's box; infinite without one."""
    low, high = (np.full((regions, len(next(iter(boxes.values()))[0])), np.inf) for _ in range(2))
    for r, (least, most) in boxes.items():
        low[r], high[r] = least, most
    return low, high


def touched(cuts: tuple[np.ndarray, np.ndarray], boxes: tuple[np.ndarray, np.ndarray], rows: np.ndarray, reach: np.ndarray,
            members: np.ndarray, metric: str, p: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (member, region) where the region's training rows span a box that lies within the reach of that row.

    Rows far from all others reach most regions of a table, so pairs come in portions of at most PAIRS_AT_ONCE, or those
    of one row.
    """
    low, high = boxes
    power = {"euclidean": 2.0, "manhattan": 1.0}.get(metric, p)
    waiting = [members]
    while waiting:
        part = waiting.pop()
        found = regions_reached(cuts, rows[part], reach[part])
        if found is None:
            waiting += [part[len(part) // 2:], part[:len(part) // 2]]
            continue
        which, region = part[found[0]], found[1]
        total = np.zeros(len(which))
        for dim in range(rows.shape[1]):
            x = rows[which, dim]
            gap = np.maximum(np.maximum(low[region, dim] - x, x - high[region, dim]), 0.0)
            total += gap if power == 1.0 else gap ** power
        near = total <= (reach[which] * (1 + 1e-9)) ** power
        near &= np.isfinite(low[region, 0])
        yield which[near], region[near]


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros((0, 1))
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _fit_regions(train: DataFrame, sizes: dict, region_rows: int, view: View | None = None) -> dict:
    """The cuts of every group with training rows, from a sample whose size MAX_REGIONS bounds.

    A view makes features comparable for the choice of cuts; the cuts are of the rows as they are.
    """
    region_rows = max(region_rows, math.ceil(sum(sizes.values()) / MAX_REGIONS))
    depths = {g: max(0, math.ceil(math.log2(n / region_rows))) for g, n in sizes.items()}
    split = [g for g, depth in depths.items() if depth]
    samples: dict = {}
    if split:
        one_in = max(1, region_rows // SAMPLE_PER_REGION)
        drawn = (train.filter(F.col("_g").isin(split) & (F.pmod(F.xxhash64("_tid", F.lit(7)), F.lit(one_in)) == 0))
                 .select("_g", "_x").toArrow())
        groups, rows = drawn["_g"].to_numpy(), _matrix(drawn["_x"])
        samples = {g: rows[groups == g] if view is None else view.see(rows[groups == g]) for g in split}
    empty = np.zeros((0, 1))
    trees = {g: fit_cuts(samples.get(g, empty), depth if len(samples.get(g, empty)) else 0) for g, depth in depths.items()}
    if view is None:
        return trees
    return {g: (dims, places * view.scale[dims] + view.center[dims]) for g, (dims, places) in trees.items()}


def _place(rows: DataFrame, regions) -> DataFrame:
    """rows with the column _r, the region that holds them; rows of groups without training rows are dropped."""
    def place(batches):
        for batch in batches:
            groups, x = batch["_g"].to_numpy(), _matrix(batch["_x"])
            for g in np.unique(groups):
                if g in regions.value:
                    at = np.flatnonzero(groups == g)
                    taken = batch.take(pa.array(at))
                    yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(regions_reached(regions.value[g], x[at])[1])],
                                                     [*batch.schema.names, "_r"])

    return rows.mapInArrow(place, T.StructType([*rows.schema.fields, T.StructField("_r", T.LongType())]))


def _send_on(rows: DataFrame, regions, boxes, metric: str, p: float, views: dict[int, View] | None,
             counted: bool = False) -> DataFrame:
    """A row for every further region whose training rows may be within a query's reach.

    With counted=True only their number by region, as (_g, _r, count), in parts that are to be added up.
    """
    def send(batches):
        seen: dict = {}
        for batch in batches:
            groups, x = batch["_f"].to_numpy(), _matrix(batch["_x"])
            reach, home = (batch[c].to_numpy(zero_copy_only=False) for c in ("reach", "_r"))
            for f in np.unique(groups).tolist():
                members = np.flatnonzero(groups == f)
                if f not in seen:
                    cuts, spans = (regions.value[f], boxes.value[f]) if views is None else (
                        views[f].cuts(regions.value[0]), views[f].boxes(boxes.value[0]))
                    seen[f] = cuts, box_sides(spans, len(cuts[0]) + 1)
                if views is not None:
                    x[members] = views[f].see(x[members])
                for start in range(0, len(members), QUERIES_AT_ONCE):
                    for which, region in touched(*seen[f], x, reach, members[start:start + QUERIES_AT_ONCE], metric, p):
                        new = region != home[which]
                        if counted:
                            reached, count = np.unique(region[new], return_counts=True)
                            own = np.full(len(reached), f if views is None else 0)
                            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (own, reached, count)], ["_g", "_r", "count"])
                            continue
                        taken = batch.drop_columns("_r").take(pa.array(which[new]))
                        yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(region[new])], [*taken.schema.names, "_r"])

    if counted:
        return rows.mapInArrow(send, "_g bigint, _r bigint, count bigint")
    fields = [f for f in rows.schema.fields if f.name != "_r"]
    return rows.mapInArrow(send, T.StructType([*fields, T.StructField("_r", T.LongType())]))


def _spans(train: DataFrame) -> tuple[dict, dict]:
    """By group and region: the box that the training rows span, and their number."""
    def span(batches):
        for batch in batches:
            keys = np.stack([batch["_g"].to_numpy(), batch["_r"].to_numpy()], 1)
            order = np.lexsort(keys.T)
            keys, x = keys[order], _matrix(batch["_x"])[order]
            if len(keys):
                starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(1)])
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(keys[starts, i]) for i in range(2)), pa.array(np.diff(np.r_[starts, len(keys)])),
                     *(pa.array(list(f.reduceat(x, starts))) for f in (np.minimum, np.maximum))],
                    ["_g", "_r", "rows", "low", "high"])

    def merge(part: pa.Table) -> pa.Table:
        low, high = _matrix(part["low"]).min(0), _matrix(part["high"]).max(0)
        return pa.table({"_g": part["_g"][:1], "_r": part["_r"][:1], "rows": [sum(part["rows"].to_pylist())],
                         "low": [low.tolist()], "high": [high.tolist()]})

    schema = "_g bigint, _r bigint, rows bigint, low array<double>, high array<double>"
    spans = train.select("_g", "_r", "_x").mapInArrow(span, schema).groupBy("_g", "_r").applyInArrow(merge, schema)
    boxes, counts = {}, {}
    for row in spans.toArrow().to_pylist():
        boxes.setdefault(row["_g"], {})[row["_r"]] = np.array(row["low"]), np.array(row["high"])
        counts[row["_g"], row["_r"]] = row["rows"]
    return boxes, counts


def _blocks(counts: dict[tuple[int, int], int], block_rows: int):
    """Number of blocks of a row's region: 1 but for regions with more rows than a task should hold."""
    full = {f"{g} {r}": math.ceil(n / block_rows) for (g, r), n in counts.items() if n > block_rows}
    if not full:
        return F.lit(1)
    found = F.create_map(*[F.lit(x) for pair in full.items() for x in pair])[F.concat_ws(" ", "_g", "_r")]
    return F.coalesce(found, F.lit(1))


def _row_counts(counts: DataFrame, block_rows: int) -> dict[tuple[int, int], int]:
    """Rows by group and region, for regions that need several blocks; counts holds them in parts."""
    full = counts.groupBy("_g", "_r").agg(F.sum("count").alias("count")).filter(F.col("count") > block_rows).collect()
    return {(r["_g"], r["_r"]): r["count"] for r in full}


FOUND_SCHEMA = f"_g bigint, _f bigint, _qid bigint, _x array<double>, _r bigint, found {FOUND}, seconds double"


def _search(queries: pa.Table, train: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray], args: tuple,
            views: dict[int, View] | None) -> pa.Table:
    """queries (_g, _f, _qid, _x, _r [, reach]) with up to k nearest of these training rows (ids, labels, parts, features)."""
    start = time.perf_counter()
    ids, labels, parts, rows = train
    if views is not None and len(queries):
        groups = queries["_f"].to_numpy()
        found = []
        for f in np.unique(groups).tolist():
            kept = np.flatnonzero(parts != views[f].left_out)
            found.append(_nearest(queries.take(pa.array(np.flatnonzero(groups == f))), ids[kept], labels[kept],
                                  views[f].see(rows[kept]), args, views[f]))
        queries = pa.concat_tables(found)
    else:
        queries = _nearest(queries, ids, labels, rows, args)
    share = (time.perf_counter() - start) / max(1, len(queries))
    return queries.append_column("seconds", pa.array(np.full(len(queries), share)))


def _nearest(queries: pa.Table, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, args: tuple,
             view: View | None = None) -> pa.Table:
    x = _matrix(queries["_x"])
    reach = queries["reach"].to_numpy() if "reach" in queries.column_names else None
    query, row, distance = nearest_rows(x if view is None else view.see(x), queries["_qid"].to_numpy(), rows, ids, *args, reach)
    ends = np.searchsorted(query, np.arange(len(queries) + 1)).astype(np.int32)
    found = pa.StructArray.from_arrays([pa.array(distance), pa.array(ids[row]), pa.array(labels[row])],
                                       ["distance", "train_id", "train_label"])
    return queries.select(["_g", "_f", "_qid", "_x", "_r"]).append_column("found", pa.ListArray.from_arrays(ends, found))


def _columns(train: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    return train["_tid"].to_numpy(), train["_lab"].to_numpy(), train["_f"].to_numpy(), _matrix(train["_x"])


def _meet(queries: DataFrame, counts: DataFrame, train: DataFrame, train_blocks, block_rows: int, args: tuple,
          views: dict[int, View] | None) -> DataFrame:
    """FOUND_SCHEMA for every query, from the training rows in its region. counts holds the queries by region, in parts."""
    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        return _search(left, _columns(right), args, views)

    def spread(blocks):
        return F.explode(F.sequence(F.lit(0), blocks - 1))

    query_blocks = _blocks(_row_counts(counts, block_rows), block_rows)
    left = (queries.withColumn("_qb", F.pmod(F.xxhash64("_qid"), query_blocks).cast("int"))
            .withColumn("_tb", spread(train_blocks)))
    right = (train.withColumn("_tb", F.pmod(F.xxhash64("_tid"), train_blocks).cast("int"))
             .withColumn("_qb", spread(query_blocks)))
    keys = ["_g", "_r", "_qb", "_tb"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, FOUND_SCHEMA)


def _meet_few(queries: DataFrame, train: DataFrame, args: tuple, views: dict[int, View] | None) -> DataFrame:
    """FOUND_SCHEMA for every query, from all training rows of its group: at most SMALL_ROWS in total, sent to every task."""
    table = train.toArrow().combine_chunks()
    groups = table["_g"].to_numpy()
    context = queries.sparkSession.sparkContext
    shared = context.broadcast({g: _columns(table.take(np.flatnonzero(groups == g))) for g in np.unique(groups).tolist()})

    def search(batches):
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            own = rows["_g"].to_numpy()
            for g in np.unique(own).tolist():
                if g in shared.value:
                    yield from _search(rows.take(np.flatnonzero(own == g)), shared.value[g], args, views).combine_chunks().to_batches()

    return (queries.withColumn("_r", F.lit(0).cast("bigint")).repartition(context.defaultParallelism)
            .mapInArrow(search, FOUND_SCHEMA))


def _best(found: DataFrame, k: int, farthest: bool) -> DataFrame:
    """The k best of all rows found for a query, nearest first."""
    merged = F.flatten(F.collect_list("found"))
    if farthest:
        merged = F.array_sort(merged, lambda a, b: F.when(a["distance"] > b["distance"], -1)
                              .when(a["distance"] < b["distance"], 1).when(a["train_id"] < b["train_id"], -1).otherwise(1))
    else:
        merged = F.array_sort(merged)
    return found.groupBy("_g", "_f", "_qid").agg(F.slice(merged, 1, k).alias("found"), F.sum("seconds").alias("seconds"))


def knn_join(query: DataFrame, train: DataFrame, k: int, metric: str = "euclidean", p: float = 2.0,
             query_id: str = "query_id", train_id: str = "train_id", label: str = "label",
             features: str = "features", group: str | None = None, exclude_self: bool = False,
             farthest: bool = False, region_rows: int = REGION_ROWS, block_rows: int = BLOCK_ROWS,
             small_rows: int = SMALL_ROWS, timed: bool = False,
             views: dict[int, View] | None = None, listed: bool = False) -> DataFrame:
    """(query_id, rank, train_id, train_label, distance) for the k nearest training rows of each query.

    query: query_id, features (array<double>) [, group]; train: train_id, label, features [, group].
    With `group`, an integer column, neighbours are searched only among training rows of the query's group, ids need
    to be unique only within a group, and the group is the first column of the result: one join serves many searches.
    With farthest=True the k farthest rows are returned instead (rank 1 is the farthest). With timed=True the
    column seconds has the task time spent on the query. Both tables are read several times. With listed=True a query is
    one row: its neighbours, nearest first, are the array found.
    With `views`, group names the view of a query, and the column part of train the part that views may leave out.
    """
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {', '.join(METRICS)}")
    if metric == "minkowski" and p in (1.0, 2.0):
        metric = "euclidean" if p == 2.0 else "manhattan"
    spark = query.sparkSession
    own = (F.col(group) if group else F.lit(0)).cast("bigint")
    key = (own if views is None else F.lit(0).cast("bigint")).alias("_g")
    part = own if views is None else F.col("part").cast("bigint")
    q = query.select(key, own.alias("_f"), F.col(query_id).cast("bigint").alias("_qid"), F.col(features).alias("_x"))
    t = train.select(key, part.alias("_f"), F.col(train_id).cast("bigint").alias("_tid"), F.col(label).cast("int").alias("_lab"),
                     F.col(features).alias("_x"))
    sizes = {r["_g"]: r["count"] for r in t.groupBy("_g").count().collect()}
    args = (k, metric, p, exclude_self, farthest)
    if sum(sizes.values()) <= small_rows:
        return _neighbor_rows(_meet_few(q, t, args, views), query, group, timed, listed)
    trees = _fit_regions(t, sizes, region_rows, next(iter(views.values())) if views else None)
    regions = spark.sparkContext.broadcast(trees)
    t = _place(t, regions)
    several = any(len(dims) for dims, _ in trees.values())
    boxes, counts = _spans(t) if several else ({}, {(g, 0): n for g, n in sizes.items()})
    blocks = _blocks(counts, block_rows)
    q = _place(q, regions)
    found = _meet(q, q.groupBy("_g", "_r").count(), t, blocks, block_rows, args, views)
    if several:
        folder = scratch_dir(spark, "neighbours")
        found.write.parquet(folder)
        found = spark.read.parquet(folder)
        # a region with fewer than k rows, or the farthest rows, bound nothing; blocks of a region bound it each
        last = F.try_element_at("found", F.lit(k))["distance"]
        bound = found.select("_g", "_f", "_qid", "_x", "_r", last.alias("reach"))
        if max(counts.values()) > block_rows:
            bound = bound.groupBy("_g", "_f", "_qid").agg(*[F.first(c).alias(c) for c in ("_x", "_r")], F.min("reach").alias("reach"))
        bound = bound.withColumn("reach", F.lit(math.inf) if farthest else F.coalesce("reach", F.lit(math.inf)))
        # queries that are sent on are many rows: looking up their regions twice is cheaper than storing them to count them
        way = bound, regions, spark.sparkContext.broadcast(boxes), metric, p, views
        further = _meet(_send_on(*way), _send_on(*way, counted=True), t, blocks, block_rows, args, views)
        found = _best(found.drop("_x", "_r").unionByName(further.drop("_x", "_r")), k, farthest)
    elif counts and max(counts.values()) > block_rows:
        found = _best(found, k, farthest)
    return _neighbor_rows(found, query, group, timed, listed)


def _neighbor_rows(found: DataFrame, query: DataFrame, group: str | None, timed: bool, listed: bool) -> DataFrame:
    """One row for every neighbour, ranked, or for every query."""
    keys = [F.col("_f").cast(query.schema[group].dataType).alias(group)] if group else []
    if listed:
        return found.select(*keys, F.col("_qid").alias("query_id"), "found", *(["seconds"] if timed else []))
    chosen = found.select(*keys, F.col("_qid").alias("query_id"), F.posexplode("found").alias("_i", "_n"), "seconds")
    return chosen.select(*([group] if group else []), "query_id", (F.col("_i") + 1).cast("int").alias("rank"), "_n.train_id",
                         "_n.train_label", "_n.distance", *(["seconds"] if timed else []))


def knn_votes(neighbors: DataFrame, k: int | None = None, weights: str = "distance",
              group_cols: tuple = ()) -> DataFrame:
    """(group..., query_id, label, share): each class's vote share among a query's first k neighbours.

    Distance weighting gives weight 1/distance; if any of the k neighbours is at distance 0, only those
    vote, equally. Uniform weighting gives every neighbour weight 1. With k None the caller has already
    kept each query's neighbours (for example per grid point, with group_cols naming the point).
    """
    if weights not in ("distance", "uniform"):
        raise ValueError(f"unknown weights {weights!r}; expected 'distance' or 'uniform'")
    g = list(group_cols)
    nb = neighbors if k is None else neighbors.filter(F.col("rank") <= k)
    if weights == "uniform":
        nb = nb.withColumn("_w", F.lit(1.0))
    else:
        has_zero = F.max((F.col("distance") == 0).cast("int")).over(Window.partitionBy(*g, "query_id"))
        nb = nb.withColumn("_z", has_zero).withColumn(
            "_w", F.when(F.col("_z") == 1, F.when(F.col("distance") == 0, 1.0).otherwise(0.0))
            .otherwise(1.0 / F.col("distance")))
    per = nb.groupBy(*g, "query_id", F.col("train_label").alias("label")).agg(F.sum("_w").alias("_v"))
    total = F.sum("_v").over(Window.partitionBy(*g, "query_id"))
    return per.withColumn("share", F.col("_v") / total).drop("_v")


def point_votes(lists: DataFrame, points: dict[int, list[tuple[int, int, str]]], group: str) -> DataFrame:
    """(group, query_id, votes): the votes of knn_votes for several settings at once, from the neighbours of knn_join(listed=True).

    points: by group, the id, k and weights of its settings. votes is an array of (param_id, label, share, best); best marks
    the label that knn_predict chooses. Every query is voted on where it is, so its neighbours are not copied for each setting.
    """
    settings = sorted({point for own in points.values() for point in own})

    def vote(batches):
        for batch in batches:
            groups, found = batch[group].to_numpy(), batch["found"]
            sizes = np.diff(found.offsets.to_numpy())
            query = np.repeat(np.arange(len(sizes)), sizes)
            place = np.arange(len(query)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            distances, labels = (found.flatten().field(c).to_numpy(zero_copy_only=False) for c in ("distance", "train_label"))
            out = []
            for point in settings:
                own = np.isin(groups, [g for g, chosen in points.items() if point in chosen])
                near = np.flatnonzero((place < point[1]) & own[query])
                out.append((*_shares(query[near], distances[near], labels[near], len(sizes), point[2]), point[0]))
            query, labels, shares, best = (np.concatenate(x) for x in list(zip(*out))[:4])
            ids = np.repeat([x[4] for x in out], [len(x[0]) for x in out])
            order = np.argsort(query, kind="stable")
            votes = pa.StructArray.from_arrays([pa.array(ids[order].astype(np.int32)), pa.array(labels[order].astype(np.int32)),
                                                pa.array(shares[order]), pa.array(best[order])], ["param_id", "label", "share", "best"])
            ends = np.searchsorted(query[order], np.arange(len(sizes) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch[group], batch["query_id"], pa.ListArray.from_arrays(ends, votes)],
                                             [group, "query_id", "votes"])

    kind = lists.schema[group].dataType.simpleString()
    return lists.select(group, "query_id", "found").mapInArrow(
        vote, f"{group} {kind}, query_id bigint, votes array<struct<param_id: int, label: int, share: double, best: boolean>>")


def _shares(query: np.ndarray, distances: np.ndarray, labels: np.ndarray, queries: int,
            weights: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Query, label, share of the votes and whether it wins, for every label among a query's neighbours."""
    if weights not in ("distance", "uniform"):
        raise ValueError(f"unknown weights {weights!r}; expected 'distance' or 'uniform'")
    weight = np.ones(len(query))
    if weights == "distance":
        same = distances == 0
        meets = np.bincount(query[same], minlength=queries) > 0
        weight = np.where(meets[query], same, 1.0 / np.where(same, 1.0, distances))
    order = np.lexsort((labels, query))
    query, labels = query[order], labels[order]
    starts = np.flatnonzero(np.r_[True, (query[1:] != query[:-1]) | (labels[1:] != labels[:-1])][:len(query)])
    sums = np.add.reduceat(weight[order], starts) if len(starts) else np.zeros(0)
    query, labels = query[starts], labels[starts]
    shares = sums / np.bincount(query, sums, queries)[query]
    best = np.zeros(len(query), bool)
    best[_first_k(query, -shares, labels, 1)] = True
    return query, labels, shares, best


def knn_predict(votes: DataFrame, group_cols: tuple = ()) -> DataFrame:
    """(group..., query_id, predicted_label, probability): the largest share, ties to the smallest label."""
    best = F.max_by(F.struct("share", F.col("label").alias("lab")),
                    F.struct(F.col("share"), (-F.col("label")).alias("neg")))
    return (votes.groupBy(*group_cols, "query_id").agg(best.alias("_b"))
            .select(*group_cols, "query_id", F.col("_b.lab").cast("int").alias("predicted_label"),
                    F.col("_b.share").alias("probability")))


def knn_class_shares(votes: DataFrame, classes: list[int], group_cols: tuple = ()) -> DataFrame:
    """(group..., query_id, class, probability) for every class of the model's class list, zeros included."""
    per_query = votes.groupBy(*group_cols, "query_id").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("label").cast("int"), F.col("share")))).alias("_m"))
    return per_query.select(*group_cols, "query_id",
                            F.explode(F.array(*[F.lit(int(c)) for c in classes])).alias("class"), "_m") \
        .select(*group_cols, "query_id", F.col("class").cast("int"),
                F.coalesce(F.col("_m")[F.col("class")], F.lit(0.0)).alias("probability"))
