"""Repairing stored posts: times and tags in the generator's form, and what stays missing."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hashflow.functions.text import hash_tokens
from hashflow.functions.time import iso_text
from hashflow.schema import POST_COLUMNS

# Unicode's White_Space characters.
BLANKS = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def _tidy(tags) -> list[str]:
    folded = (unicodedata.normalize("NFKC", t).strip(BLANKS).lower() for t in tags if t is not None)
    return list(dict.fromkeys(t for t in folded if t))


@F.pandas_udf(T.ArrayType(T.StringType()))
def _repaired_tags(tags: pd.Series, written: pd.Series) -> pd.Series:
    return pd.Series([(_tidy(t) if t is not None else []) or (_tidy(w) if w is not None else []) for t, w in zip(tags, written)],
                     dtype=object)


def repair_posts(corpus: DataFrame) -> DataFrame:
    """One row per post with repaired ``created_at`` and ``hashtags``, and ``missing``: the fields it still lacks.

    Tags are normalised (NFKC, no surrounding white space, lower case) and kept once each; a post
    without any takes those written in its text. Spark has no NFKC, so tags, and only tags, pass
    through a pandas UDF.
    """
    fixed = (corpus.select(*POST_COLUMNS).distinct()
             .withColumn("created_at", iso_text("created_at"))
             .withColumn("hashtags", _repaired_tags("hashtags", hash_tokens("text"))))
    lacks = [F.when(F.coalesce(F.length(c) == 0, F.lit(True)), F.lit(c)) for c in ("text", "username", "created_at")]
    lacks.append(F.when(F.size("hashtags") == 0, F.lit("hashtags")))
    return fixed.withColumn("missing", F.array_compact(F.array(*lacks)))
