"""Tag normalisation for case-insensitive counting."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _fold(tags: pd.Series) -> pd.Series:
    def one(t):
        if t is None:
            return None
        folded = unicodedata.normalize("NFKC", t).strip().lower()
        return folded or None
    return tags.map(one)


def fold_tag(tag: Column | str) -> Column:
    """NFKC, surrounding white space removed, full lower-casing; empty becomes null.

    Spark has no NFKC function, so this runs as an Arrow-batched pandas UDF; apply
    it to distinct tags (the vocabulary), not to every occurrence.
    """
    return _fold(F.col(tag) if isinstance(tag, str) else tag)
