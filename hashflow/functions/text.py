"""Text expressions: payload decoding, tag labels and the text a generator writes."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(value: Column | str) -> Column:
    """Binary payload as text, each invalid UTF-8 sequence replaced by U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def tag_label(tag: Column | str) -> Column:
    """'#' followed by the tag; null stays null."""
    return F.concat(F.lit("#"), _col(tag))


def tag_labels(tags: Column | str) -> Column:
    """Every non-null tag as '#tag', in order, joined by single spaces; '' when none."""
    labels = F.transform(F.filter(_col(tags), lambda t: t.isNotNull()), lambda t: F.concat(F.lit("#"), t))
    return F.coalesce(F.array_join(labels, " "), F.lit(""))


def first_sentence(text: Column | str) -> Column:
    """Text up to and including its first '.', or all of it when it has none."""
    t = _col(text)
    dot = F.instr(t, ".")
    return F.when(dot > 0, F.substring(t, F.lit(1), dot)).otherwise(t)


def post_text(sentence: Column | str, tags: Column | str) -> Column:
    """A sentence, a single space, then the tag labels: the text of a generated post."""
    return F.concat(_col(sentence), F.lit(" "), tag_labels(tags))


def one_json_value(text: Column | str) -> Column:
    """``text`` if it is exactly one JSON value, else null.

    Spark's JSON readers stop after the first value; inside an array, whatever follows it shows.
    """
    t = _col(text)
    return F.when(F.json_array_length(F.concat(F.lit("["), t, F.lit(",0]"))) == 2, t)


def hash_tokens(text: Column | str) -> Column:
    """Whitespace-separated tokens of ``text`` that start with '#', without the '#'."""
    tokens = F.split(_col(text), r"(?U)\s+")
    return F.transform(F.filter(tokens, lambda w: w.startswith("#")), lambda w: F.substring(w, 2, 1 << 30))
