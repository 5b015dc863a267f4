"""Classification metrics as aggregates over prediction tables.

Every operator takes grouping columns (a run, or a fold and grid point), so one job evaluates many
models at once. All metrics derive from one aggregate, the confusion counts per (group, true, predicted),
which shrinks the prediction rows to groups x classes^2 on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowforge.functions.ranking import in_ranges

TRUE = "true_label"
PRED = "predicted_label"


def _ratio(num, den):
    """num / den as double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def label_universe(pred: DataFrame, group_cols: Sequence[str], true_col: str = TRUE,
                   pred_col: str = PRED) -> DataFrame:
    """(group..., label, in_truth, in_prediction) for every label seen as truth or prediction."""
    g = list(group_cols)
    truth = pred.select(*g, F.col(true_col).alias("label"), F.lit(True).alias("in_truth"),
                        F.lit(False).alias("in_prediction"))
    guess = pred.select(*g, F.col(pred_col).alias("label"), F.lit(False).alias("in_truth"),
                        F.lit(True).alias("in_prediction"))
    return (truth.unionByName(guess).groupBy(*g, "label")
            .agg(F.bool_or("in_truth").alias("in_truth"), F.bool_or("in_prediction").alias("in_prediction")))


def confusion_counts(pred: DataFrame, group_cols: Sequence[str], true_col: str = TRUE,
                     pred_col: str = PRED) -> DataFrame:
    """Sparse confusion counts: (group..., true_label, predicted_label, count) for pairs that occur."""
    return (pred.groupBy(*group_cols, F.col(true_col).alias(TRUE), F.col(pred_col).alias(PRED))
            .agg(F.count(F.lit(1)).alias("count")))


def dense_confusion(counts: DataFrame, universe: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Confusion counts over universe x universe per group, zero cells included."""
    g = list(group_cols)
    labels = universe.select(*g, "label")
    cells = (labels.withColumnRenamed("label", TRUE)
             .join(labels.withColumnRenamed("label", PRED), on=g))
    return (cells.join(counts, on=[*g, TRUE, PRED], how="left")
            .withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("bigint")))


def normalize_confusion(dense: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add share = count / row total of its true label, 0 for an empty row."""
    row = Window.partitionBy(*group_cols, TRUE)
    return dense.withColumn("share", _ratio(F.col("count"), F.sum("count").over(row)))


def class_margins(counts: DataFrame, universe: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Per group and label of the universe: t, p, tp and N, with the one-vs-rest rates."""
    g = list(group_cols)
    t = counts.groupBy(*g, F.col(TRUE).alias("label")).agg(F.sum("count").alias("t"))
    p = counts.groupBy(*g, F.col(PRED).alias("label")).agg(F.sum("count").alias("p"))
    tp = counts.filter(F.col(TRUE) == F.col(PRED)).select(*g, F.col(TRUE).alias("label"),
                                                          F.col("count").alias("tp"))
    n = counts.groupBy(*g).agg(F.sum("count").alias("N"))
    m = (universe.select(*g, "label")
         .join(t, [*g, "label"], "left").join(p, [*g, "label"], "left").join(tp, [*g, "label"], "left")
         .join(n, g, "left")
         .fillna(0, subset=["t", "p", "tp"]))
    for c in ("t", "p", "tp", "N"):
        m = m.withColumn(c, F.col(c).cast("bigint"))
    return (m.withColumn("precision", _ratio(F.col("tp"), F.col("p")))
            .withColumn("recall", _ratio(F.col("tp"), F.col("t")))
            .withColumn("f1", _ratio(2 * F.col("tp"), F.col("t") + F.col("p")))
            .withColumn("fpr", _ratio(F.col("p") - F.col("tp"), F.col("N") - F.col("t")))
            .withColumn("fnr", _ratio(F.col("t") - F.col("tp"), F.col("t"))))


def summary_metrics(margins: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Accuracy, macro and weighted precision / recall / F1 / FPR / FNR, and MCC per group.

    Macro metrics are plain means over the label universe, so a class that a fold never shows counts with
    0 for precision, recall and F1; weighted ones are sum(metric * t) / N. MCC is computed in double so N^2
    products cannot overflow.
    """
    g = list(group_cols)
    t = F.col("t").cast("double")
    p = F.col("p").cast("double")
    aggs = [F.first("N").alias("rows"),
            F.sum("tp").alias("_tp"), F.sum(t * p).alias("_tp_cross"),
            F.sum(p * p).alias("_p2"), F.sum(t * t).alias("_t2")]
    for m in ("precision", "recall", "f1", "fpr", "fnr"):
        aggs.append(F.avg(m).alias(f"{m}_macro"))
        aggs.append(F.sum(F.col(m) * t).alias(f"_{m}_w"))
    s = margins.groupBy(*g).agg(*aggs)
    n = F.col("rows").cast("double")
    out = s.withColumn("accuracy", _ratio(F.col("_tp"), F.col("rows")))
    for m in ("precision", "recall", "f1", "fpr", "fnr"):
        out = out.withColumn(f"{m}_weighted", _ratio(F.col(f"_{m}_w"), n))
    den = F.sqrt((n * n - F.col("_p2")) * (n * n - F.col("_t2")))
    mcc = F.when(den > 0, (n * F.col("_tp").cast("double") - F.col("_tp_cross")) / den).otherwise(F.lit(0.0))
    out = out.withColumn("mcc", mcc).withColumn("rows", F.col("rows").cast("bigint"))
    cols = [*g, "rows", "accuracy", "precision_macro", "recall_macro", "f1_macro", "fpr_macro", "fnr_macro",
            "precision_weighted", "recall_weighted", "f1_weighted", "fpr_weighted", "fnr_weighted", "mcc"]
    return out.select(*cols)


def classification_summary(pred: DataFrame, group_cols: Sequence[str], universe: DataFrame | None = None,
                           true_col: str = TRUE, pred_col: str = PRED) -> DataFrame:
    """summary_metrics straight from prediction rows; the universe defaults to labels seen per group."""
    counts = confusion_counts(pred, group_cols, true_col, pred_col)
    if universe is None:
        universe = label_universe(pred, group_cols, true_col, pred_col)
    return summary_metrics(class_margins(counts, universe, group_cols), group_cols)


def roc_auc_weighted(probs: DataFrame, rows: DataFrame, group_cols: Sequence[str],
                     class_col: str = "class", score_col: str = "probability",
                     row_key: str = "holdout_index", true_col: str = TRUE, labelled: bool = False) -> DataFrame:
    """Exact one-vs-rest ROC AUC, averaged over true classes weighted by their size.

    probs: (group..., row_key, class, probability) with at most one row per (group, row, class).
    rows:  (group..., row_key, true_label), one row per scored row. A missing probability counts as 0.
    With labelled=True probs has true_label as well and need not be joined with rows.
    Ties count one half. The running count of lower-scored negatives is exact and distributed: scores are
    collapsed to (group, class, score) counts and dealt out in ranges of about equally many distinct scores,
    however close together they lie; only the scores of one range share a window.
    Returns (group..., classes, roc_auc); roc_auc is null for groups with fewer than two true classes.
    """
    g = list(group_cols)
    sizes = rows.groupBy(*g, F.col(true_col).alias("cls")).agg(F.count(F.lit(1)).alias("t_c"))
    n_rows = rows.groupBy(*g).agg(F.count(F.lit(1)).alias("N"))
    known = [F.col(true_col).alias("_true")] if labelled else []
    scored = probs.select(*g, row_key, F.col(class_col).alias("cls"), F.col(score_col).alias("score"), *known)
    if not labelled:
        scored = scored.join(rows.select(*g, row_key, F.col(true_col).alias("_true")), [*g, row_key])
    present = (scored.groupBy(*g, "cls", "score")
               .agg(F.count_if(F.col("_true") == F.col("cls")).alias("pos"),
                    F.count_if(F.col("_true") != F.col("cls")).alias("neg")))
    seen = present.groupBy(*g, "cls").agg(F.sum("pos").alias("pos_seen"), F.sum("neg").alias("neg_seen"))
    classes = sizes.join(n_rows, g)
    # rows with no probability for a class score 0 for it
    zeros = (classes.join(seen, [*g, "cls"], "left").fillna(0, subset=["pos_seen", "neg_seen"])
             .select(*g, "cls", F.lit(0.0).alias("score"),
                     (F.col("t_c") - F.col("pos_seen")).alias("pos"),
                     (F.col("N") - F.col("t_c") - F.col("neg_seen")).alias("neg"))
             .filter((F.col("pos") > 0) | (F.col("neg") > 0)))
    points = (present.join(classes.select(*g, "cls"), [*g, "cls"], "left_semi").unionByName(zeros)
              .groupBy(*g, "cls", "score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")))
    points = in_ranges(points, [*g, "cls", "score"], "_b")
    before_in_range = (Window.partitionBy(*g, "cls", "_b").orderBy("score")
                       .rowsBetween(Window.unboundedPreceding, -1))
    points = points.withColumn("_neg_in", F.coalesce(F.sum("neg").over(before_in_range), F.lit(0)))
    earlier_ranges = Window.partitionBy(*g, "cls").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    range_neg = (points.groupBy(*g, "cls", "_b").agg(F.sum("neg").alias("_bn"))
                 .withColumn("_neg_off", F.coalesce(F.sum("_bn").over(earlier_ranges), F.lit(0))).drop("_bn"))
    points = points.join(range_neg, [*g, "cls", "_b"])
    below = (F.col("_neg_off") + F.col("_neg_in")).cast("double")
    per_class = (points.groupBy(*g, "cls")
                 .agg(F.sum(F.col("pos").cast("double") * (below + F.col("neg").cast("double") / 2)).alias("_u"))
                 .join(classes, [*g, "cls"]))
    per_class = per_class.withColumn(
        "auc", F.try_divide(F.col("_u"), F.col("t_c").cast("double") * (F.col("N") - F.col("t_c")).cast("double")))
    out = (per_class.groupBy(*g)
           .agg(F.count(F.lit(1)).cast("int").alias("classes"),
                F.sum(F.col("auc") * F.col("t_c")).alias("_num"), F.sum("t_c").alias("_den")))
    return out.select(*g, "classes",
                      F.when(F.col("classes") >= 2, F.col("_num") / F.col("_den")).alias("roc_auc"))


def probability_sum_violations(probs: DataFrame, group_cols: Sequence[str], row_key: str = "holdout_index",
                               score_col: str = "probability", tolerance: float = 1e-6) -> DataFrame:
    """Groups whose per-row probabilities do not sum to 1 within tolerance, with the count of such rows."""
    g = list(group_cols)
    sums = probs.groupBy(*g, row_key).agg(F.sum(score_col).alias("_s"))
    return (sums.filter(F.abs(F.col("_s") - 1.0) > tolerance).groupBy(*g)
            .agg(F.count(F.lit(1)).alias("bad_rows")))
