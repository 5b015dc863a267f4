"""Exact search for the best documents of every query text, by a dual-tree search.

A document's term has an impact that depends on how often it occurs and on the document's length, and a score is
the weighted sum of the impacts of an item's terms. Items and documents each form a hierarchy. A node of documents
holds the largest impact of every term below it, a node of items the terms and weights of all items below it, so
one sum bounds the scores of all their pairs. Where the bound is under the weakest score that any of the items still
needs, the whole batch of pairs is skipped; no result is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowforge.llm.text_arrays import SubstringHashes, row_slices, text_buffers, word_spans
from flowforge.session import scratch_dir
from flowforge.sources.tables import read_table

BEST = 10
#: Items searched for in one pass over the documents; further ones get passes of their own.
ITEMS_AT_ONCE = 2000
#: Cells of the table of impacts, by term and document, that a task searches at once.
TABLE_CELLS = 1 << 23
FAN_OUT = 16
#: One document in this many is searched first, for scores that the best documents of an item must reach.
SCOUTS = 32


def term_hashes(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, last row, and hash and row (from the first) of every term, for slices of a text column.

    Terms are runs of ASCII letters, digits and characters beyond ASCII; only A to Z are lower-cased.
    """
    letters = np.full(256, 0x20, np.uint8)
    for low, high in ((0x30, 0x3A), (0x41, 0x5B), (0x61, 0x7B), (0x80, 0x100)):
        letters[low:high] = np.arange(low, high)
    letters[0x41:0x5B] += 0x20
    data, offsets = text_buffers(column)
    for first, last in row_slices(offsets):
        part, inner = letters[data[offsets[first]:offsets[last]]], offsets[first:last + 1] - offsets[first]
        starts, ends, rows = word_spans(part, inner)
        yield first, last, SubstringHashes(part).of(starts, ends), rows


@dataclass
class Items:
    """A block of items, in an order that puts items of similar terms together."""
    ids: list
    terms: list[np.ndarray]     # of every item, as indices into vocabulary
    vocabulary: np.ndarray      # sorted term hashes

    def levels(self, weights: np.ndarray) -> list[list[tuple[np.ndarray, np.ndarray]]]:
        """Terms and weights of all nodes, from the top level down to single items."""
        level = self.terms
        levels = [level]
        for _ in range(2):
            level = [np.unique(np.concatenate(level[i:i + FAN_OUT])) for i in range(0, len(level), FAN_OUT)]
            levels.append(level)
        return [[(terms, weights[terms]) for terms in level] for level in reversed(levels)]


def item_blocks(items: DataFrame) -> Iterator[Items]:
    """Items by item_id, in blocks; rows of one item_id are one item with the terms of all."""
    def flush(found: dict) -> Items:
        vocabulary, uses = np.unique(np.concatenate([np.unique(h) for h in found.values()]), return_counts=True)
        terms = {i: np.searchsorted(vocabulary, np.unique(h)) for i, h in found.items()}
        # items that share frequent terms come together
        order = sorted(terms, key=lambda i: sorted((-uses[t], t) for t in terms[i])[:8])
        return Items(order, [terms[i] for i in order], vocabulary)

    found: dict = {}
    for row in items.select("item_id", "text").orderBy("item_id").toLocalIterator():
        hashes = [h for _, _, h, _ in term_hashes(pa.array([row["text"]], pa.string()))]
        if hashes and len(hashes[0]):
            if len(found) >= ITEMS_AT_ONCE and row["item_id"] not in found:
                yield flush(found)
                found = {}
            found[row["item_id"]] = np.concatenate([found.get(row["item_id"], hashes[0][:0]), *hashes])
    if found:
        yield flush(found)


def item_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """doc_id, size (number of terms) and, for terms of the vocabulary, terms and counts of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for first, last, hashes, rows in term_hashes(batch.column(1)):
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                found = known[at] == hashes
                pairs, counts = np.unique(rows[found] * len(known) + at[found], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(last - first + 1) * len(known)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(np.bincount(rows, minlength=last - first)),
                     *(pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (pairs % len(known), counts))],
                    ["doc_id", "size", "terms", "counts"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {id_type}, size bigint, terms array<int>, counts array<int>")


def impacts(sizes: np.ndarray, counts: np.ndarray, docs: int, total: int) -> np.ndarray:
    """How much a term that occurs `counts` times adds in documents of these sizes, before weighting."""
    lengths = 10 + 90 * sizes * docs // total
    return 1_000_000_000 * counts // (1000 * counts + 8 * lengths)


class BestDocuments:
    """The highest-scoring documents of every item so far; equal scores go to the smaller id."""

    def __init__(self, levels: list, floors: np.ndarray, best: int):
        self.levels, self.best, self.compared = levels, best, 0
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in floors]
        self.needed = [floors.astype(float)]
        for _ in levels[1:]:
            self.needed.insert(0, np.zeros(-(-len(self.needed[0]) // FAN_OUT)))
        self._raise_needs()

    def _raise_needs(self) -> None:
        """A node of items needs the weakest score that any item below it needs."""
        for above, below in zip(self.needed[-2::-1], self.needed[:0:-1]):
            above[:] = np.minimum.reduceat(below, np.arange(0, len(below), FAN_OUT))

    def add(self, ids: np.ndarray, table: np.ndarray) -> None:
        """Search documents, given their impacts by term and document."""
        nodes = [table]
        for _ in self.levels[1:]:
            nodes.insert(0, np.maximum.reduceat(nodes[0], np.arange(0, nodes[0].shape[1], FAN_OUT), axis=1))
        for item in range(len(self.levels[0])):
            self._descend(0, item, np.arange(nodes[0].shape[1]), nodes, ids)
        self._raise_needs()

    def _descend(self, level: int, item: int, docs: np.ndarray, nodes: list[np.ndarray], ids: np.ndarray) -> None:
        terms, weights = self.levels[level][item]
        bounds = weights @ nodes[level][np.ix_(terms, docs)]
        self.compared += len(docs)
        open_docs = (bounds >= self.needed[level][item]) & (bounds > 0)
        docs, bounds = docs[open_docs], bounds[open_docs]
        if not len(docs):
            return
        if level == len(self.levels) - 1:  # single items and documents: bounds are scores
            scores = np.r_[self.found[item][0], bounds.astype(np.int64)]
            found = np.r_[self.found[item][1], ids[docs]]
            order = np.lexsort((found, -scores))[:self.best]
            self.found[item] = scores[order], found[order]
            if len(order) == self.best:
                self.needed[level][item] = max(self.needed[level][item], scores[order[-1]])
            return
        below = (docs[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
        below = below[below < nodes[level + 1].shape[1]]
        for child in range(item * FAN_OUT, min((item + 1) * FAN_OUT, len(self.levels[level + 1]))):
            self._descend(level + 1, child, below, nodes, ids)


def best_documents(counted: DataFrame, items: Items, weights: np.ndarray, docs: int, total: int, floors: np.ndarray,
                   best: int) -> DataFrame:
    """The best documents of every item, rank from 1: item (its place in the block), rank, doc_id, score.

    counted is the result of item_terms; floors are scores that an item's best documents are known to reach.
    """
    shared = counted.sparkSession.sparkContext.broadcast((items.levels(weights), floors))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, least = shared.value
        state = BestDocuments(levels, least, best)
        step = max(FAN_OUT, min(1024, TABLE_CELLS // len(weights)))
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                terms, counts = (part.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
                if not len(terms):
                    continue
                rows = np.repeat(np.arange(part.num_rows), part.column(2).value_lengths().to_numpy())
                values = impacts(part.column(1).to_numpy()[rows], counts, docs, total)
                # documents with the same strongest term lie together, so their nodes have few other terms
                strongest = np.lexsort((weights[terms] * values, rows))[np.r_[np.flatnonzero(np.diff(rows)), len(rows) - 1]]
                with_terms = rows[strongest]
                order = np.lexsort((values[strongest], terms[strongest]))
                column = np.zeros(part.num_rows, np.int64)
                column[with_terms[order]] = np.arange(len(order))
                table = np.zeros((len(weights), len(order)), np.float32)  # exact for impacts below 2 ** 24
                table[terms, column[rows]] = values
                state.add(part.column(0).to_numpy()[with_terms[order]], table)
        for item, (scores, found) in enumerate(state.found):
            if len(found):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), item, np.int32)), pa.array(found), pa.array(scores)],
                                                 ["item", "doc_id", "score"])

    found = counted.filter(F.size("terms") > 0).mapInArrow(search, "item int, doc_id bigint, score bigint")
    place = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= best)
            .select("item", "rank", "doc_id", "score"))


def rank_documents(items: DataFrame, docs: DataFrame, best: int = BEST) -> DataFrame:
    """The `best` highest-scoring documents of every item: item_id, rank, doc_id, score.

    items holds item_id and text, docs doc_id (an integer) and text; other columns are ignored. Only documents that
    share a term with the item have a score; equal scores rank by doc_id. Rows of one item_id count as one item,
    repeated documents as documents of their own. Null and empty texts have no terms: such documents count for
    nothing, such items get no rows, nor does any item if a table is empty. Documents without a doc_id count for
    the weights of terms, but are not returned.
    """
    spark = docs.sparkSession
    id_type = items.schema["item_id"].dataType.simpleString()
    result = spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id bigint, score bigint")
    for block in item_blocks(items):
        folder = scratch_dir(spark, "terms")
        item_terms(docs, block.vocabulary).write.parquet(folder)
        counted = spark.read.parquet(folder)
        number, total = counted.filter("size > 0").agg(F.count(F.lit(1)), F.sum("size")).first()
        if not number:
            break
        frequency = np.zeros(len(block.vocabulary), np.int64)
        for term, count in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            frequency[term] = count
        weights = np.array([math.floor(1000 * math.log((2 * number + 2) / (2 * f + 1))) for f in frequency.tolist()], float)
        named = counted.filter("doc_id is not null").withColumn("doc_id", F.col("doc_id").cast("bigint"))
        floors = np.zeros(len(block.ids))
        scouts = named.filter(F.pmod(F.xxhash64("doc_id"), F.lit(SCOUTS)) == 0)
        for row in best_documents(scouts, block, weights, number, total, floors, best).filter(F.col("rank") == best).collect():
            floors[row["item"]] = row["score"]
        ids = spark.createDataFrame(list(enumerate(block.ids)), f"item int, item_id {id_type}")
        found = best_documents(named, block, weights, number, total, floors, best).join(F.broadcast(ids), "item")
        result = result.unionByName(found.drop("item"))
    return result


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """rank_documents for every item of the benchmark table over the documents table."""
    return rank_documents(read_table(spark, data_dir, "benchmark"), read_table(spark, data_dir, "documents"))
