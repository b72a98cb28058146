"""Decoding topic records into posts, and the tag-array operators on them.

Payloads are read as UTF-8 (invalid bytes become U+FFFD) and parsed with
``from_json`` in permissive mode: a field of the wrong kind becomes null and
marks the record corrupt, other fields survive, and text that is not one JSON
object gives all-null fields.

Each payload is parsed exactly once, against a schema holding only the fields
a job reads. The parsed struct is spread into columns by a generator
(``inline`` of a one-element array); filters on parsed fields then stay above
it instead of being pushed below with a second copy of the parse. Parsing
happens before records are de-duplicated, so only those fields cross the
shuffle, never the raw payload.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hashflow.functions.text import one_json_value, utf8_text
from hashflow.schema import CORRUPT_COLUMN, DECODE_SCHEMA, TOPIC_POST_COLUMNS, TOPIC_POST_SCHEMA

RECORD_KEY = ["partition", "offset"]


def text_only(value: Column) -> Column:
    """A variant's text if it is a JSON string, else null."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def json_text(value: Column) -> Column:
    """A variant as JSON text, which tells 5 from "5"; JSON null is null."""
    return F.nullif(F.to_json(value), F.lit("null"))


def parse_fields(df: DataFrame, fields: Sequence[str], keep: Sequence[str] = (), value: str = "value",
                 schema: T.StructType = TOPIC_POST_SCHEMA, exact: Mapping[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """``keep`` columns plus the named payload fields, from one parse per row.

    A row whose payload is null or not a JSON object keeps its place with null fields.
    Fields named in ``exact`` are read as variants, which keep the kind of JSON value, and
    converted by the function given there.
    """
    exact = exact or {}
    wanted = T.StructType([T.StructField(f.name, T.VariantType()) if f.name in exact else f
                           for f in schema.fields if f.name in set(fields)])
    parsed = F.array(F.from_json(one_json_value(utf8_text(value)), wanted))
    if exact:
        # Variants are converted before the rows are made. Spark takes a variant column for 2 KB wide, so
        # dropping it afterwards would make a large table look small enough to broadcast.
        parsed = F.transform(parsed, lambda post: F.struct(*[exact.get(f.name, lambda c: c)(post[f.name]).alias(f.name) for f in wanted]))
    rows = df.select(*keep, F.inline(parsed))
    # JSON has no NaN or infinity: those come from quoted text.
    finite = {f.name: F.when(F.abs(f.name) < float("inf"), F.col(f.name)) for f in wanted if f.dataType == T.DoubleType()}
    return rows.withColumns(finite) if finite else rows


STRING_FIELDS = ["id", "text", "username", "created_at", "streaming_timestamp", "batch_id"]
_NUMBER_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _nested(kind: Column) -> Column:
    return kind.startswith("OBJECT") | kind.startswith("ARRAY")


def decode_posts(df: DataFrame, value: str = "value", keep: Sequence[str] | None = None,
                 strict: bool = True) -> DataFrame:
    """Typed posts with a ``corrupt`` flag: the payload is not one JSON object or a
    present field has the wrong kind (then only that field is null). A null
    payload gives null fields, not corrupt.

    ``from_json`` decodes leniently: it reads an array or object in a text field
    as its JSON text, an object inside the tag array as text, and a quoted NaN
    as a number. With ``strict`` (the default) the records where that may have
    happened are parsed again into a variant and such fields are flagged and
    nulled; the second parse runs only for those few records.
    """
    keep = RECORD_KEY if keep is None else list(keep)
    parsed = F.from_json(one_json_value(utf8_text(value)), DECODE_SCHEMA, {"columnNameOfCorruptRecord": CORRUPT_COLUMN})
    rows = df.select(*keep, F.col(value).alias("_value"), F.inline(F.array(parsed)))
    lenient = F.col(CORRUPT_COLUMN).isNotNull() | (F.col("_value").isNotNull() & one_json_value(utf8_text("_value")).isNull())
    if not strict:
        return rows.select(*keep, *TOPIC_POST_COLUMNS, lenient.alias("corrupt"))
    # Lenient parsing shows where it may have been lenient: nested values come back
    # as JSON text starting with '[' or '{', and a quoted NaN or infinity as a
    # non-finite number. Only those records are parsed again, exactly.
    def looks_nested(c: Column) -> Column:
        return c.startswith("[") | c.startswith("{")

    score_col = F.col("viral_score")
    suspect = F.coalesce(F.exists("hashtags", looks_nested), F.lit(False)) | F.coalesce(
        F.isnan(score_col) | (F.abs(score_col) == F.lit(float("inf"))), F.lit(False))
    for f in STRING_FIELDS:
        suspect = suspect | F.coalesce(looks_nested(F.col(f)), F.lit(False))
    rows = rows.select("*", suspect.alias("_suspect"))
    exact = F.when(F.col("_suspect"), F.try_parse_json(utf8_text("_value")))

    def kind(field: str) -> Column:
        return F.schema_of_variant(F.try_variant_get(exact, f"$.{field}", "variant"))

    bad = {f: F.coalesce(_nested(kind(f)), F.lit(False)) for f in STRING_FIELDS}
    elements = F.try_variant_get(exact, "$.hashtags", "array<variant>")
    bad["hashtags"] = F.coalesce(F.exists(elements, lambda e: _nested(F.schema_of_variant(e))), F.lit(False))
    score = kind("viral_score")
    bad["viral_score"] = F.coalesce((score != "VOID") & ~score.rlike(_NUMBER_KINDS), F.lit(False))
    not_object = F.col("_suspect") & ~F.coalesce(F.schema_of_variant(exact).startswith("OBJECT"), F.lit(False))
    flagged = lenient | not_object
    for f, b in bad.items():
        flagged = flagged | b
    fields = [F.when(~bad[c], F.col(c)).alias(c) if c in bad else F.col(c) for c in TOPIC_POST_COLUMNS]
    return rows.select(*keep, *fields, flagged.alias("corrupt"))


def distinct_records(df: DataFrame, fields: Sequence[str] = (), keep: Sequence[str] = (),
                     exact: Mapping[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """One row per topic position (partition, offset) with ``keep`` columns and payload ``fields``.

    The archive may hold a position more than once; copies are identical, so a
    distinct over the position and what is derived from it keeps one. The
    partial aggregate removes nearby copies before the shuffle.
    """
    cols = RECORD_KEY + list(keep)
    rows = parse_fields(df, fields, cols, exact=exact) if fields else df.select(*cols)
    return rows.distinct()


def tag_records(records: DataFrame, fields: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """Distinct records with their ``hashtags`` array (null when the payload has none)."""
    return distinct_records(records, ["hashtags", *fields], keep)


def select_tags(df: DataFrame, tags: str = "hashtags") -> DataFrame:
    """Keep only the tag array (with the record position)."""
    return df.select(*RECORD_KEY, tags)


def tagged_posts(df: DataFrame, tags: str = "hashtags") -> DataFrame:
    """Posts whose tag array is present and non-empty (a null element still counts)."""
    return df.where(F.size(tags) > 0)


def explode_tags(df: DataFrame, tags: str = "hashtags", keep: Sequence[str] | None = None,
                 tag: str = "hashtag") -> DataFrame:
    """One row per array element with its 0-based ``tag_pos``; repeats and nulls kept."""
    keep = RECORD_KEY if keep is None else list(keep)
    return df.select(*keep, F.posexplode(tags).alias("tag_pos", tag))


def topic_tag_occurrences(records: DataFrame, fields: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """Every tag occurrence of the distinct records:
    (partition, offset, *keep, *fields, tag_pos, hashtag)."""
    recs = tag_records(records, fields, keep)
    return explode_tags(recs, keep=RECORD_KEY + list(keep) + [f for f in fields if f != "hashtags"])
