"""Token counts of whole texts by looking words up instead of tokenising every text.

Byte-level BPE never joins a word to the white space after it, so a text's tokens are those of its words, each
taken with the white space before it. Two tiers hold how many tokens a word has. A compact hash table of the
corpus's frequent words is broadcast to every task and answers for most words. The others are tokenised once a
worker and kept in its cache. Words never leave the task that reads them: what tasks exchange to find the frequent
ones is a summary of fixed size each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowforge.llm.packing import default_tokenizer
from flowforge.llm.text_arrays import WHITE_SPACE, SubstringHashes, row_slices, text_buffers
from flowforge.llm.token_ids import ChunkTokenizer, chunk_spans
from flowforge.sources.tables import read_table

LIMIT = 1024
FREQUENT_BITS = 15
CACHE_BITS = 20
#: Tasks that merge the summaries of all others; each sends one summary to the driver.
MERGERS = 16
SUMMARY = "words array<bigint>, votes array<bigint>, tokens array<bigint>"


class WordTable:
    """Token counts of words by hash. A hash has one slot, given by its first bits, and a slot holds one word."""

    def __init__(self, bits: int):
        self.shift = np.uint64(64 - bits)
        self.words = np.zeros(1 << bits, np.uint64)
        self.tokens = np.zeros(1 << bits, np.uint32)

    def slots(self, words: np.ndarray) -> np.ndarray:
        return (words >> self.shift).astype(np.int64)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which words the table knows, and what it holds in their slots."""
        slots = self.slots(words)
        tokens = self.tokens[slots]
        return (self.words[slots] == words) & (tokens > 0), tokens.astype(np.int64)

    def put(self, words: np.ndarray, tokens: np.ndarray) -> None:
        slots = self.slots(words)
        self.words[slots] = words
        self.tokens[slots] = tokens


class FrequentWords(WordTable):
    """The word of each slot that a majority vote over all occurrences leaves, so frequent words stay."""

    def __init__(self, bits: int = FREQUENT_BITS):
        super().__init__(bits)
        self.votes = np.zeros(1 << bits, np.int64)

    def challengers(self, words: np.ndarray, votes: np.ndarray) -> np.ndarray:
        """Indices of the given distinct words that take over a slot; the votes of all are counted."""
        slots = self.slots(words)
        order = np.lexsort((votes, slots))
        order = order[np.r_[slots[order][1:] != slots[order][:-1], True]]  # the strongest word of each slot
        slots, words, votes = slots[order], words[order], votes[order]
        same = self.words[slots] == words
        self.votes[slots] += np.where(same, votes, -votes)
        new = self.votes[slots] < 0
        self.votes[slots[new]] *= -1
        return order[new]

    def summary(self) -> pa.RecordBatch:
        used = np.flatnonzero(self.tokens)
        columns = (self.words[used].view(np.int64), self.votes[used], self.tokens[used].astype(np.int64))
        return pa.RecordBatch.from_arrays([pa.array([c]) for c in columns], ["words", "votes", "tokens"])

    def merge(self, words: np.ndarray, votes: np.ndarray, tokens: np.ndarray) -> None:
        new = self.challengers(words, votes)
        self.put(words[new], tokens[new])


class WordCounter:
    """Token counts of words that are not frequent. The cache has a fixed size: a new word takes over its slot."""

    def __init__(self, definition: str):
        tokenizer = ChunkTokenizer(definition)
        self.encoder, self.sizes = tokenizer.encoder, tokenizer.sizes
        self.cache = WordTable(CACHE_BITS)

    def count(self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Tokens of distinct words, given their hashes and where each stands in the text."""
        known, tokens = self.cache.find(words)
        new = np.flatnonzero(~known)
        if not len(new):
            return tokens
        whole = data.tobytes()
        # words from white space to a plain letter stay apart when joined, so one call tokenises them all
        last = data[ends[new] - 1]
        apart = np.isin(data[starts[new]], WHITE_SPACE) & ~np.isin(last, WHITE_SPACE) & (last < 0x80)
        for i in new[~apart]:
            tokens[i] = len(self._encode(whole[starts[i]:ends[i]]))
        joined = new[apart]
        ids = self._encode(b"".join([whole[a:b] for a, b in zip(starts[joined].tolist(), ends[joined].tolist())]))
        last_tokens = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(ends[joined] - starts[joined]))
        tokens[joined] = np.diff(last_tokens, prepend=-1)
        self.cache.put(words[new], tokens[new])
        return tokens

    def _encode(self, text: bytes) -> list[int]:
        return self.encoder.encode(text.decode(), allowed_special="all")


@lru_cache(maxsize=1)
def worker_counter(definition: str) -> WordCounter:
    """The counter that all tasks of a worker share."""
    return WordCounter(definition)


def _words(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """First row, last row, bytes, and hashes, starts and ends of the words of every slice of a column."""
    for first, last in row_slices(offsets):
        part, inner = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        starts, ends = chunk_spans(part, inner)
        yield inner, part, SubstringHashes(part).of(starts, ends), starts, ends


def frequent_words(docs: DataFrame, definition: str, bits: int = FREQUENT_BITS) -> FrequentWords:
    """Token counts of the frequent words of all texts of docs, at most one for each of 2 ** bits slots."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, counter = FrequentWords(bits), worker_counter(shared.value)
        for batch in batches:
            for _, data, hashes, starts, ends in _words(*text_buffers(batch.column(0))):
                words, first, votes = np.unique(hashes, return_index=True, return_counts=True)
                if len(words):
                    new = found.challengers(words, votes)
                    at = first[new]
                    found.put(words[new], counter.count(words[new], starts[at], ends[at], data))
        yield found.summary()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = FrequentWords(bits)
        for batch in batches:
            merge_rows(found, batch)
        yield found.summary()

    def merge_rows(found: FrequentWords, batch: pa.RecordBatch | pa.Table) -> None:
        for row in range(batch.num_rows):
            words, votes, tokens = (batch.column(i)[row].values.to_numpy() for i in range(3))
            if len(words):
                found.merge(words.view(np.uint64), votes, tokens)

    found = FrequentWords(bits)
    merge_rows(found, docs.select("text").mapInArrow(survey, SUMMARY).repartition(MERGERS)
               .mapInArrow(merge, SUMMARY).toArrow())
    shared.unpersist()
    return found


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = LIMIT) -> DataFrame:
    """n_bytes, n_tokens and over_limit (more than `limit` tokens) of every text of docs (doc_id, text).

    Counts are those of the tokenizer's own library without added tokens; the name of a special token inside a
    text counts as that token. A null or empty text has no bytes and no tokens. Every row gets a row, repeated
    ones too; other columns are ignored. A text of any length is counted whole. The tokenizer must be a plain
    byte-level one, others are rejected.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    frequent = frequent_words(docs, definition)
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((definition, frequent.words, frequent.tokens))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, words, tokens = shared.value
        table, counter = WordTable(FREQUENT_BITS), worker_counter(definition)
        table.words, table.tokens = words, tokens
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            totals = [np.zeros(0, np.int64)]
            for inner, part, hashes, starts, ends in _words(data, offsets):
                known, tokens = table.find(hashes)
                missed = np.flatnonzero(~known)
                rare, first, which = np.unique(hashes[missed], return_index=True, return_inverse=True)
                at = missed[first]
                tokens[missed] = counter.count(rare, starts[at], ends[at], part)[which]
                rows = np.searchsorted(inner, starts, side="right") - 1
                totals.append(np.bincount(rows, tokens, len(inner) - 1).astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(offsets)), pa.array(np.concatenate(totals))],
                                             ["doc_id", "n_bytes", "n_tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", "text").mapInArrow(count, f"doc_id {id_type}, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def count_corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """count_tokens over the documents table."""
    return count_tokens(read_table(spark, data_dir, "documents"), default_tokenizer())
