"""Number formatting for text exports.

Doubles are written in the shortest decimal form that reads back to the same number, as Python prints
them ('1.0' for whole values, '12345678.0', '0.0001'); integers as plain digits; missing values as 'nan'.
The double formatting runs as an Arrow-batched pandas function, the only per-value Python in the export.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MISSING_TOKEN = "nan"


@pandas_udf(StringType())
def format_double(values: pd.Series) -> pd.Series:
    return values.map(lambda v: MISSING_TOKEN if pd.isna(v) else repr(float(v)))


def format_number(col: Column, is_integral: bool) -> Column:
    """Text of a numeric column under the export rules."""
    if is_integral:
        return F.coalesce(col.cast("string"), F.lit(MISSING_TOKEN))
    return format_double(col.cast("double"))
