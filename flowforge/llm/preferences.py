"""Formatting of preference data: one prompt and two completions for every pair of conversations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
TURNS_PER_BLOCK = 256
LAST_TURN = 2 ** 31 - 1


def _header() -> Column:
    return F.concat(F.lit(OPEN), F.col("role"), F.lit("\n"))


def _joined(part: str) -> Column:
    """Text of the turns of one part, in order, and the spans of it that count for the loss."""
    turns = F.array_sort(F.collect_list(F.when(F.col("part") == part, F.struct("turn", "role", "rendered", "trained", "head"))))
    spans = F.aggregate(
        turns,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda done, t: F.struct(
            (done.at + F.char_length(t.rendered)).alias("at"),
            F.when(t.trained, F.concat(done.spans, F.array(F.struct(
                (done.at + t["head"]).cast("int").alias("start"),
                (F.char_length(t.rendered) - t["head"] - 1).cast("int").alias("length"))))).otherwise(done.spans).alias("spans")),
        lambda done: done.spans)
    return F.struct(F.concat_ws("", F.transform(turns, lambda t: t.rendered)).alias("text"), spans.alias("spans"))


def format_preferences(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Prompt and masked completions of pairs of conversations.

    turns holds pair_id, chosen (boolean: the turn is of the preferred conversation or of the other), turn,
    role and text; other columns are ignored. The longest run of first turns that both conversations have in
    common is rendered once as the prompt; what follows in each is its completion.

    Columns: pair_id, block, prompt, chosen, chosen_spans, rejected, rejected_spans. Spans (start, length, in
    characters of the completion) cover what a model is trained on: the texts of trained_role with their end
    marks. Conversations longer than 256 turns continue in further blocks of the same pair, so that no row has
    to hold more; others have block 0 only.

    Turns are in the order of turn, null last; turns of equal number are in the order of role and text, and
    repeated rows count once. A null role or text is empty, and marks of turns inside a text are broken up with
    a space. Equal conversations have empty completions; so has a side without any turns of its own.
    """
    clean = F.coalesce(F.col("text"), F.lit(""))
    for mark in (OPEN, CLOSE):
        clean = F.replace(clean, F.lit(mark), F.lit(mark.replace("<|", "<| ")))
    rows = (turns.filter(F.col("pair_id").isNotNull())
            .select("pair_id", F.coalesce(F.col("turn").cast("int"), F.lit(LAST_TURN)).alias("turn"),
                    F.coalesce("role", F.lit("")).alias("role"), clean.alias("text"), F.col("chosen").alias("of_chosen"))
            .groupBy("pair_id", "turn", "role", "text")
            .agg(F.coalesce(F.max(F.col("of_chosen")), F.lit(False)).alias("in_chosen"),
                 F.coalesce(F.max(~F.col("of_chosen")), F.lit(False)).alias("in_rejected")))
    alone = F.when(~(F.col("in_chosen") & F.col("in_rejected")), F.col("turn"))
    forks = rows.groupBy("pair_id").agg(F.min(alone).alias("fork"))

    shared = F.col("fork").isNull() | (F.col("turn") < F.col("fork"))
    parts = F.when(shared, F.array(F.lit("prompt"))).otherwise(
        F.filter(F.array(F.when(F.col("in_chosen"), "chosen"), F.when(F.col("in_rejected"), "rejected")),
                 lambda p: p.isNotNull()))
    first = F.when(shared, F.lit(0)).otherwise(F.col("fork"))
    rendered = (rows.join(forks, "pair_id")
                .select("pair_id", "turn", "role", F.explode(parts).alias("part"),
                        F.floor((F.col("turn") - first) / TURNS_PER_BLOCK).cast("int").alias("block"),
                        F.concat(_header(), F.col("text"), F.lit(CLOSE + "\n")).alias("rendered"),
                        F.char_length(_header()).alias("head"), (F.col("role") == trained_role).alias("trained")))
    return (rendered.groupBy("pair_id", "block")
            .agg(*[_joined(p).alias(p) for p in ("prompt", "chosen", "rejected")])
            .select("pair_id", "block", F.col("prompt.text").alias("prompt"),
                    F.col("chosen.text").alias("chosen"), F.col("chosen.spans").alias("chosen_spans"),
                    F.col("rejected.text").alias("rejected"), F.col("rejected.spans").alias("rejected_spans")))
