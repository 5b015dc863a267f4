"""Scoring of a table of source texts by a text classifier: one that the caller supplies, or one learned here."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from flowforge.functions.draws import uniform_draw
from flowforge.session import scratch_dir
from flowforge.sources.tables import read_table

#: Places for the hashed tokens of texts.
HASHED_TOKENS = 1 << 16

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def score_texts(df: DataFrame, text_col: str, make_model: Callable[[], Callable[[list], list]],
                batch_size: int = 16, extra_cols: tuple = ()) -> DataFrame:
    """Add `answer`: the model's output for each text, trimmed of surrounding white space.

    make_model builds the model once per task; the model maps a list of inputs to a list of answers and
    is called on batches of batch_size rows. Extra columns, if any, are passed with the text as tuples.
    """
    @pandas_udf(StringType())
    def answers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        model = make_model()
        for frame in batches:
            rows = list(frame.itertuples(index=False, name=None)) if frame.shape[1] > 1 else list(frame.iloc[:, 0])
            out = []
            for start in range(0, len(rows), batch_size):
                out.extend(model(rows[start:start + batch_size]))
            yield pd.Series([None if a is None else str(a).strip() for a in out])

    return df.withColumn("answer", answers(F.struct(F.col(text_col), *[F.col(c) for c in extra_cols])))


def text_tokens(text: Column) -> Column:
    """The fields of a text, each with its place; numbers by sign and order of magnitude."""
    def token(field: Column, place: Column) -> Column:
        number = field.try_cast("double")
        size = F.when(number == 0, F.lit("0")).otherwise(
            F.concat(F.when(number < 0, "-").otherwise("+"), F.floor(F.log2(F.abs(number)) * 2).cast("string")))
        return F.concat_ws("=", place.cast("string"), F.coalesce(size, field))
    return F.transform(F.split(F.coalesce(text, F.lit("")), r"[|\s]+"), token)


def trimmed(column: str) -> Column:
    return F.regexp_replace(column, r"^\s+|\s+$", "")


def learn_answers(pairs: DataFrame, text_col: str, target_col: str) -> PipelineModel | None:
    """Naive Bayes classifier from texts to their trimmed targets; None if no row has a target."""
    known = pairs.select(text_tokens(F.col(text_col)).alias("_tokens"), trimmed(target_col).alias("_target")) \
        .filter("_target IS NOT NULL")
    if known.isEmpty():
        return None
    index = StringIndexer(inputCol="_target", outputCol="_class").fit(known)
    return Pipeline(stages=[
        index, HashingTF(inputCol="_tokens", outputCol="_counts", numFeatures=HASHED_TOKENS),
        NaiveBayes(featuresCol="_counts", labelCol="_class", predictionCol="_answer"),
        IndexToString(inputCol="_answer", outputCol="answer", labels=index.labels)]).fit(known)


def score_by_learning(pairs: DataFrame, id_col: str = "pair_id", text_col: str = "source_text",
                      target_col: str = "target_text", seed: int = 42) -> DataFrame:
    """Add `answer`, from a classifier that has not seen the row: each half is scored by what the other half teaches.

    Null and empty texts get the most common target. Answers are null if the other half has no target at all.
    """
    half = F.coalesce(uniform_draw(seed, "text_halves", id_col) < 0.5, F.lit(False))
    parts = []
    for side in (True, False):
        model = learn_answers(pairs.filter(half != F.lit(side)), text_col, target_col)
        rows = pairs.filter(half == F.lit(side))
        if model is None:
            parts.append(rows.withColumn("answer", F.lit(None).cast("string")))
            continue
        scored = rows.withColumn("_tokens", text_tokens(F.col(text_col)))
        for stage in model.stages[1:]:  # the first stage only numbers the targets
            scored = stage.transform(scored)
        parts.append(scored.select(*pairs.columns, "answer"))
    return parts[0].unionByName(parts[1])


def score_text_batches(spark: SparkSession, data_dir: str, make_model: Callable[[], Callable[[list], list]] | None = None,
                       batch_size: int = 16) -> DataFrame:
    """The trimmed answer of a text classifier to every source text, next to the target.

    make_model supplies the classifier (see score_texts). Without one, a naive Bayes classifier learns from the
    table itself, never from the rows that it answers. The answers are written below the checkpoint folder.
    """
    pairs = read_table(spark, data_dir, "text_label_outputs").select("pair_id", "source_text", "target_text")
    scored = score_texts(pairs, "source_text", make_model, batch_size) if make_model else score_by_learning(pairs)
    folder = scratch_dir(spark, "text-answers")
    scored.select("pair_id", "answer", "target_text",
                  F.coalesce(F.col("answer") == trimmed("target_text"), F.lit(False)).alias("exact")).write.parquet(folder)
    return spark.read.parquet(folder)
