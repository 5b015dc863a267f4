"""Scoring of documents by cross-entropy difference between two language models.

A target model learns from the documents one wants more of, a background model from all others. Both are
bigram models over one vocabulary with the same smoothing. A document's score is the mean difference of their
losses per word: the lower it is, the more the document resembles the target.

Every word and every word pair of the corpus counts, so the models grow with it and no task holds them. Words
travel to the counts instead: each text's word pairs are dealt out by word, the task that gets a word has all
its occurrences and sums up the losses by text. With the smoothing

    p(w | h) = (c(h, w) + PRIOR * p(w)) / (c(h) + PRIOR),    p(w) = (c(w) + 1) / (words + vocabulary + 1)

the numerator depends on w and its pairs only and the denominator on h only, so one exchange is enough. The
end of a text counts as a continuation of its last word. A text's own counts are left out when it is scored:
otherwise its rare words would tell which of the two models has seen it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowforge.llm.row_numbers import numbered
from flowforge.llm.text_arrays import give_back_memory, mix, row_slices, text_buffers, word_hashes
from flowforge.session import scratch_dir
from flowforge.sources.tables import read_table

#: Weight of the single-word probability, in words.
PRIOR = 100.0
#: Words and pairs with this share of all words are counted ahead, so that their occurrences can be spread.
FREQUENT_SHARE = 1e-4
BUCKET_BYTES = 10_000_000
#: Up to so many ids of good documents go to every task; more are joined by a shuffle.
MAX_SENT_IDS = 5_000_000
MAX_PENDING = 2_000_000
#: Words that a task sorts and deals out at a time.
MAX_DEALT = 1_500_000
COUNTS = "item bigint, target bigint, background bigint"
START = np.uint64(0x5851F42D4C957F2D)
#: Arrays of a message: of its words, of its entries (a word after another in a text) and of its texts.
ENTRIES = {"words": np.uint64, "runs": np.uint32, "high": np.uint32, "low": np.uint16, "text": np.uint16,
           "pair_count": np.uint32, "word_count": np.uint32, "followed": np.uint32,
           "numbers": np.int64, "sides": np.int8, "lengths": np.uint32}
SUMS = {"numbers": np.int64, "n_words": np.uint32, "target_bits": np.float32, "background_bits": np.float32}


def count_items(texts: DataFrame, items: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """How often each item occurs in target and background texts.

    texts holds text and is_target; items turns the hashes and row numbers of a slice's words into the same
    number of integers. Tasks add up their own counts first, so frequent items are shuffled once per task.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, size = [], 0
        for batch in batches:
            data, offsets = text_buffers(batch.column(0))
            target = batch.column(1).to_numpy(zero_copy_only=False)
            for first, last in row_slices(offsets):
                words, rows = word_hashes(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
                if len(words):
                    kinds, which = np.unique(items(words, rows).view(np.int64), return_inverse=True)
                    wanted = np.bincount(which, target[first:last][rows], len(kinds)).astype(np.int64)
                    pending.append((kinds, wanted, np.bincount(which, minlength=len(kinds)) - wanted))
                    size += len(kinds)
                if size > MAX_PENDING:
                    pending = [summed(pending)]
                    size = len(pending[0][0])
                    if size > MAX_PENDING // 2:
                        yield as_batch(pending.pop())
                        size = 0
        if pending:
            yield as_batch(summed(pending))
        pending.clear()
        give_back_memory()

    def summed(parts: list[tuple]) -> tuple:
        kinds, target, background = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(kinds, kind="stable")
        starts = np.flatnonzero(np.diff(kinds[order], prepend=kinds[order][0] - 1))
        return kinds[order][starts], np.add.reduceat(target[order], starts), np.add.reduceat(background[order], starts)

    def as_batch(part: tuple) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in part], ["item", "target", "background"])

    return (texts.select("text", "is_target").mapInArrow(count, COUNTS)
            .groupBy("item").agg(F.sum("target").alias("target"), F.sum("background").alias("background")))


@dataclass
class Frequent:
    """Counts (items x 2, target and background) of frequent items, sorted by item."""

    items: np.ndarray
    counts: np.ndarray

    def find(self, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the items are frequent, and the place of each in the counts."""
        if not len(self.items):
            return np.zeros(len(items), bool), np.zeros(len(items), np.int64)
        at = np.minimum(np.searchsorted(self.items, items), len(self.items) - 1)
        return self.items[at] == items, at


@dataclass
class CorpusCounts:
    """What every task knows: sizes of both sides and the frequent words and pairs."""

    size: int  # bytes of all texts
    texts: np.ndarray
    total: np.ndarray
    vocabulary: int
    words: Frequent
    pairs: Frequent


def frequent_items(counts: DataFrame, least: float) -> Frequent:
    """Items with at least so many occurrences."""
    table = counts.filter(F.col("target") + F.col("background") >= least).toArrow()
    items = table["item"].to_numpy().view(np.uint64)
    order = np.argsort(items)
    return Frequent(items[order], np.stack([table["target"].to_numpy(), table["background"].to_numpy()], 1)[order])


def words_before(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """48 bits of the hash of the word before each word, or of the text's start."""
    before = np.r_[START, words[:-1]]
    before[np.diff(rows, prepend=-1) != 0] = START
    return before >> np.uint64(16)


def pair_hashes(words: np.ndarray, before: np.ndarray) -> np.ndarray:
    return mix(words + mix(before + np.uint64(1)))


def count_corpus(docs: DataFrame) -> CorpusCounts:
    """Counts over docs (text, is_target); where is_target is null, only the text's size counts."""
    spark = docs.sparkSession
    texts = docs.filter("is_target IS NOT NULL")
    folder = scratch_dir(spark, "word-counts")
    count_items(texts, lambda words, rows: words).write.parquet(folder)
    counts = spark.read.parquet(folder)
    zero = F.lit(0)
    *total, vocabulary = counts.agg(F.coalesce(F.sum("target"), zero), F.coalesce(F.sum("background"), zero),
                                    F.count(F.lit(1))).first()
    least = max(FREQUENT_SHARE * sum(total), 2)
    words = frequent_items(counts, least)

    def frequent_pairs(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        # a frequent pair consists of frequent words, or begins a text; all other pairs count as one
        known = words.find(hashes)[0]
        first = np.diff(rows, prepend=-1) != 0
        return np.where(known & (first | np.r_[False, known[:-1]]), pair_hashes(hashes, words_before(hashes, rows)), np.uint64(0))

    pairs = frequent_items(count_items(texts, frequent_pairs).filter("item != 0"), least)
    has_words = F.col("text").rlike(r"[^ \t\n\x0B\f\r]")
    size, *started = docs.agg(F.coalesce(F.sum(F.octet_length("text")), zero), F.count_if(has_words & F.col("is_target")),
                              F.count_if(has_words & ~F.col("is_target"))).first()
    return CorpusCounts(size, np.array(started), np.array(total), vocabulary, words, pairs)


def packed(arrays: dict[str, np.ndarray], kinds: dict[str, type]) -> list[bytes]:
    return [arrays[name].astype(kind).tobytes() for name, kind in kinds.items()]


def unpacked(table: pa.Table, kinds: dict[str, type]) -> Iterator[dict[str, np.ndarray]]:
    for i in range(table.num_rows):
        yield {name: np.frombuffer(table[name][i].as_buffer(), kind) for name, kind in kinds.items()}


def message_schema(kinds: dict[str, type]) -> str:
    return ", ".join(["bucket bigint", *(f"{name} binary" for name in kinds)])


def as_messages(buckets: list[int], rows: list[list[bytes]], kinds: dict[str, type]) -> pa.Table:
    columns = zip(*rows) if rows else [[] for _ in kinds]
    return pa.table([pa.array(buckets, pa.int64()), *(pa.array(x, pa.binary()) for x in columns)], ["bucket", *kinds])


def starts_of_runs(*columns: np.ndarray) -> np.ndarray:
    """Where any of the sorted columns changes."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce([x[1:] != x[:-1] for x in columns])
    return np.flatnonzero(changed)


def deal_words(shared, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task that turns texts (_row, text, _side) into one message for each bucket of words."""
    def messages(parts: list[tuple], numbers: list[int], sides: list[int]) -> Iterator[pa.RecordBatch]:
        words, before, text, last = (np.concatenate(x) for x in zip(*parts))
        parts.clear()
        numbers, sides, lengths = np.array(numbers), np.array(sides), np.bincount(text, minlength=len(numbers))
        order = np.lexsort((before, text, words))
        words, before, text, last = words[order], before[order], text[order], last[order]
        own = starts_of_runs(words, text)
        entry = starts_of_runs(words, text, before)
        which = np.searchsorted(own, entry, side="right") - 1
        word_count = np.diff(np.r_[own, len(words)])
        # how often a word is followed by another is noted at the first of its entries in a text
        followed = np.where(own[which] == entry, (word_count - np.add.reduceat(last.astype(np.int64), own))[which], 0)
        pair_count, word_count = np.diff(np.r_[entry, len(words)]), word_count[which]
        words, before, text = words[entry], before[entry], text[entry]
        spread = shared.value.words.find(words)[0]
        pairs = pair_hashes(words, before)
        # occurrences of a frequent pair are spread by text
        key = np.where(spread, np.where(shared.value.pairs.find(pairs)[0], mix(pairs + text.astype(np.uint64)), pairs), mix(words))
        bucket = (key % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
        for number in np.flatnonzero(np.diff(edges)):
            at = order[edges[number]:edges[number + 1]]
            runs = starts_of_runs(words[at])
            texts, place = np.unique(text[at], return_inverse=True)
            yield as_messages([int(number)], [packed({
                "words": words[at][runs], "runs": np.diff(np.r_[runs, len(at)]), "high": before[at] >> np.uint64(16),
                "low": before[at] & np.uint64(0xFFFF), "text": place, "pair_count": pair_count[at],
                "word_count": word_count[at], "followed": followed[at], "numbers": numbers[texts],
                "sides": sides[texts], "lengths": lengths[texts]}, ENTRIES)], ENTRIES).to_batches()[0]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size, numbers, sides = [], 0, [], []
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            for first, last in row_slices(offsets):
                words, rows = word_hashes(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
                if not len(words):
                    continue
                if parts and (size + len(words) > MAX_DEALT or len(numbers) + last - first > 1 << 16):
                    yield from messages(parts, numbers, sides)
                    parts, size, numbers, sides = [], 0, [], []
                ends = np.diff(rows, append=-1) != 0
                parts.append((words, words_before(words, rows), (rows + len(numbers)).astype(np.int32), ends))
                size += len(words)
                numbers += batch.column(0)[first:last].to_pylist()
                sides += batch.column(2)[first:last].to_pylist()
        if parts:
            yield from messages(parts, numbers, sides)
        give_back_memory()

    return deal


def sum_losses(shared, groups: int) -> Callable[[pa.Table], pa.Table]:
    """Task that turns all messages of a bucket into sums of losses by text, one message for each group of texts."""
    def losses(table: pa.Table) -> pa.Table:
        corpus, parts, texts = shared.value, [], 0
        for part in unpacked(table, ENTRIES):
            part["words"] = np.repeat(part["words"], part.pop("runs"))
            part["before"] = part.pop("high").astype(np.uint64) << np.uint64(16) | part.pop("low")
            part["text"] = part["text"].astype(np.int64) + texts
            texts += len(part["numbers"])
            parts.append(part)
        del table
        x = {name: np.concatenate([part.pop(name) for part in parts]) for name in list(parts[0])}
        pairs, pair = np.unique(pair_hashes(x["words"], x.pop("before")), return_inverse=True)
        words, word = np.unique(x.pop("words"), return_inverse=True)
        side, length = x["sides"][x["text"]], x["lengths"][x["text"]]
        (word_known, word_at), (pair_known, pair_at) = corpus.words.find(words), corpus.pairs.find(pairs)
        sums = []
        for i, own in enumerate((side == 1, side == 0)):
            seen = np.where(own, x["pair_count"], 0)
            word_counts, pair_counts = np.bincount(word, seen, len(words)), np.bincount(pair, seen, len(pairs))
            word_counts[word_known] = corpus.words.counts[word_at[word_known], i]
            pair_counts[pair_known] = corpus.pairs.counts[pair_at[pair_known], i]
            others = word_counts[word] - np.where(own, x["word_count"], 0)
            single = (others + 1) / (corpus.total[i] - np.where(own, length, 0) + corpus.vocabulary + 1)
            bits = x["followed"] * np.log2(others + PRIOR) - x["pair_count"] * np.log2(pair_counts[pair] - seen + PRIOR * single)
            sums.append(np.bincount(x["text"], bits, texts))
        n_words = np.bincount(x["text"], x["pair_count"], texts)
        group = (mix(x["numbers"].view(np.uint64)) % np.uint64(groups)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        edges = np.searchsorted(group[order], np.arange(groups + 1))
        filled, rows = np.flatnonzero(np.diff(edges)), []
        for number in filled:
            at = order[edges[number]:edges[number + 1]]
            rows.append(packed({"numbers": x["numbers"][at], "n_words": n_words[at], "target_bits": sums[0][at],
                                "background_bits": sums[1][at]}, SUMS))
        del x, sums
        give_back_memory()
        return as_messages(filled.tolist(), rows, SUMS)

    return losses


def sum_texts(table: pa.Table) -> pa.Table:
    """Sums of each text of a group over all buckets."""
    parts = list(unpacked(table, SUMS))
    numbers, which = np.unique(np.concatenate([part["numbers"] for part in parts]), return_inverse=True)
    sums = {name: np.bincount(which, np.concatenate([part[name] for part in parts])) for name in list(SUMS)[1:]}
    return pa.table({"_row": numbers, **sums, "n_words": sums["n_words"].astype(np.int64)})


def add_scores(docs: DataFrame, is_target: Column) -> DataFrame:
    """docs with n_words, target_bits, background_bits (losses per word) and score, their difference.

    is_target tells which model learns from a text; texts where it is null are scored only. Whole texts are
    scored; the losses and the score of texts without words are null. Columns of docs with those names are
    replaced.
    """
    names = ["target_bits", "background_bits"]
    docs = numbered(docs.withColumn("_target", is_target).drop("n_words", *names, "score"))
    corpus = count_corpus(docs.select("text", F.col("_target").alias("is_target")))
    shared = docs.sparkSession.sparkContext.broadcast(corpus)
    buckets = groups = corpus.size // BUCKET_BYTES + 1
    side = F.coalesce(F.col("_target").cast("int"), F.lit(2))
    sums = (docs.select("_row", "text", side.alias("_side"))
            .mapInArrow(deal_words(shared, buckets), message_schema(ENTRIES))
            .groupBy("bucket").applyInArrow(sum_losses(shared, groups), message_schema(SUMS))
            .groupBy("bucket").applyInArrow(sum_texts, "_row bigint, n_words bigint, target_bits double, background_bits double"))
    found = docs.join(sums, "_row", "left")
    for i, name in enumerate(names):
        others = F.lit(int(corpus.texts[i])) - F.coalesce((F.col("_target") == F.lit(i == 0)).cast("int"), F.lit(0))
        found = found.withColumn(name, (F.col(name) + F.log2(others + F.lit(PRIOR))) / F.col("n_words"))
    return (found.withColumn("n_words", F.coalesce("n_words", F.lit(0)))
            .withColumn("score", F.col("target_bits") - F.col("background_bits")).drop("_row", "_target"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document scored against the documents labelled as good. Columns: doc_id, n_words, target_bits,
    background_bits, score."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    good = read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id", F.lit(True).alias("good")).distinct()
    if good.count() <= MAX_SENT_IDS:
        good = F.broadcast(good)  # texts stay where they are
    scored = add_scores(docs.join(good, "doc_id", "left"), F.coalesce("good", F.lit(False)))
    return scored.select("doc_id", "n_words", "target_bits", "background_bits", "score")
