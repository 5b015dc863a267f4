"""Checks of model input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T


def validate_model_input(df: DataFrame, label_col: str = "LABEL", fail: bool = True) -> DataFrame:
    """One row per column: column, SQL type, role ('label', 'feature' or 'rejected') and ok.

    A missing label adds a row (label_col, null, 'label', false). With fail, any failed check raises.
    """
    rows = []
    for f in df.schema.fields:
        if f.name == label_col:
            rows.append((f.name, f.dataType.simpleString(), "label", True))
        elif isinstance(f.dataType, T.NumericType):
            rows.append((f.name, f.dataType.simpleString(), "feature", True))
        else:
            rows.append((f.name, f.dataType.simpleString(), "rejected", False))
    if label_col not in df.columns:
        rows.append((label_col, None, "label", False))
    if fail and not all(r[3] for r in rows):
        bad = [r[0] for r in rows if not r[3]]
        raise ValueError(f"model input fails validation: {bad}")
    return df.sparkSession.createDataFrame(rows, "column string, type string, role string, ok boolean")
