"""Text normalisation for finding names that differ only in form.

Spark has no built-in Unicode normalisation, so the folding runs in a vectorised pandas
UDF. Callers apply it to distinct names only (after an aggregation), never to every row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def fold(name: str) -> str:
    """NFC form, trimmed of surrounding white space, lower-cased."""
    return unicodedata.normalize("NFC", name).strip().lower()


@F.pandas_udf(StringType())
def _fold_series(names: pd.Series) -> pd.Series:
    return names.map(lambda s: fold(s) if isinstance(s, str) else None)


def folded_name(name: str | Column) -> Column:
    """Column form of :func:`fold`; NULL stays NULL."""
    return _fold_series(F.col(name) if isinstance(name, str) else name)
