"""Quality rules whose cutoffs come with a limit on how many good documents they reject.

Each document gets measures of its form and wording. Cutoffs are tried from lax to strict:
each level lets every measure reject a small share of the good documents in one half of the
labelled ones. On the other half, the exact binomial distribution tells how surely the
rules of a level together reject at most the allowed share of a stratum's good documents.
The chance of error is divided among all levels of all strata, so that every statement
holds at once, and any level that passes may be chosen. A stratum with too few labels for
proof keeps all that passes the base rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hashflow.session import stored
from hashflow.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
LETTERS = r"^[^\x00-\x40\x5B-\x60\x7B-\x7F]+\z"
#: Words count as equal to judge wording if they begin with the same letters, as inflected forms do.
STEM_LETTERS = 6
LEAST_WORDS = 20
REPEATED_PERCENT = 30
#: Shares of good documents that each measure may reject, level by level.
LEVELS = (0.0, 0.001, 0.002, 0.005, 0.01, 0.02)
#: The rules reject at most this share of a stratum's good documents ...
RISK = 0.05
#: ... unless an event of this chance happened.
ERROR = 0.05
MEASURES = ("symbol_share", "capital_share", "mark_share", "repeated_share", "line_share", "telling_words")
#: Labelled documents that telling words are learned from at most, and how many words are kept.
SAMPLE_ROWS, MOST_WORDS = 20_000, 1_000
#: A telling word occurs in so many labelled documents, and in bad ones by so many standard deviations too often.
LEAST_DOCUMENTS, DEVIATIONS = 10, 6.0


def _pairs(array: str, step: int, merge) -> Column:
    """``merge`` of every element and the one ``step`` places on."""
    n = F.greatest(F.size(array) - step, F.lit(0))
    return F.zip_with(F.slice(array, 1, n), F.slice(array, step + 1, n), merge)


def with_repeats(words: DataFrame) -> DataFrame:
    """Add n_repeat_words: how many of ``words`` lie in a run of eight that the text holds more than once.

    Runs are compared by a 64-bit hash. Each step is a column of its own, so that it is worked out once.
    """
    rows = words.withColumn("_run", F.transform("words", lambda w: F.xxhash64(w)))
    for step in (1, 2, 4):
        rows = rows.withColumn("_run", _pairs("_run", step, lambda a, b: F.xxhash64(a, b)))
    placed = F.sort_array(F.transform("_run", lambda h, i: F.struct(h.alias("run"), i.alias("at"))))
    rows = rows.withColumn("_run", F.when(F.size(F.array_distinct("_run")) < F.size("_run"), placed))
    same = _pairs("_run", 1, lambda a, b: F.when(a["run"] == b["run"], F.array(a["at"], b["at"])))
    rows = rows.withColumn("_run", F.sort_array(F.array_distinct(F.flatten(F.filter(same, lambda x: x.isNotNull())))))
    covered = F.aggregate(_pairs("_run", 1, lambda a, b: F.least(b - a, F.lit(8))), F.lit(8), lambda n, x: n + x)
    return rows.withColumn("n_repeat_words", F.coalesce(F.when(F.size("_run") > 0, covered), F.lit(0)).cast("long")).drop("_run")


def _stems(words: Column | str) -> Column:
    return F.transform(words, lambda w: F.left(w, F.lit(STEM_LETTERS)))


def measured(docs: DataFrame, telling: Sequence[str] = ()) -> DataFrame:
    """(doc_id, stratum, text) with the text's counts, ``base_failed`` and MEASURES instead of the text."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    rows = (docs.select("doc_id", "stratum", text.alias("text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"))
            .withColumn("lines", lines))
    found = F.array_intersect(_stems("words"), F.array(*map(F.lit, telling)))
    counted = with_repeats(rows).select(
        "doc_id", "stratum", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", F.size("lines").alias("n_lines"),
        F.regexp_count("text", F.lit("[A-Z]")).alias("capitals"), F.regexp_count("text", F.lit("[!?]")).alias("marks"),
        (F.size(found) if telling else F.lit(0)).cast("double").alias("telling_words"))
    chars, words = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    return counted.withColumns({
        "base_failed": failed, "symbol_share": F.col("n_symbols") / chars, "capital_share": F.col("capitals") / chars,
        "mark_share": F.col("marks") / chars, "repeated_share": F.col("n_repeat_words") / words,
        "line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))}).drop("n_lines", "capitals", "marks")


def few_successes(k: Column, n: Column, chance: float) -> Column:
    """The exact probability of at most ``k`` successes in ``n`` trials, for k < n * chance.

    Sums the terms of the binomial distribution relative to the largest, the last one.
    """
    odds = chance / (1 - chance)
    start = F.struct((n * F.log1p(F.lit(-chance))).alias("log_term"), F.lit(1.0).alias("sum"))

    def more(done: Column, i: Column) -> Column:
        ratio = (n - i + 1) / i * odds
        return F.struct((done["log_term"] + F.log(ratio)).alias("log_term"), (done["sum"] / ratio + 1).alias("sum"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<long>"))
    return F.aggregate(steps, start, more, lambda done: F.exp(done["log_term"] + F.log(done["sum"])))


def _tuning(doc_id: str) -> Column:
    """Is a labelled document in the half that cutoffs are made from? The other half tests them."""
    return F.xxhash64(F.lit(3), doc_id) % 2 == 0


def telling_words(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, most: int = MOST_WORDS) -> list[str]:
    """Word beginnings, of letters only, that mark bad documents, learned from at most ``sample_rows`` labelled ones of the tuning half."""
    sample = (labels.where(_tuning("doc_id")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
              .select(F.col("doc_id").alias("of"), "good"))
    stems = F.array_distinct(_stems(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))))
    rows = docs.join(F.broadcast(sample), F.col("doc_id") == F.col("of")).select("good", stems.alias("words"))
    share = rows.agg(F.avg((~F.col("good")).cast("int"))).first()[0] or 0.0
    counts = (rows.select("good", F.explode("words").alias("word")).groupBy("word")
              .agg(F.count("*").alias("n"), F.count_if(~F.col("good")).alias("bad")))
    usual = F.col("n") * share
    often = (F.col("bad") > F.col("n") / 2) & (F.col("bad") > usual + DEVIATIONS * F.sqrt(usual * (1 - share)))
    top = counts.where((F.col("n") >= LEAST_DOCUMENTS) & often & F.col("word").rlike(LETTERS)).orderBy(F.desc("bad"), "word").limit(most)
    return [r.word for r in top.collect()]


def safe_limits(rated: DataFrame, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """(stratum, limits): the chosen cutoffs of each stratum that has a level proved safe.

    ``rated`` has stratum, doc_id, ``good`` and MEASURES. Of the safe levels the one that parts
    good and bad documents of the tuning half best is taken, the laxest of equal ones.
    """
    tuning = rated.withColumn("tuning", _tuning("doc_id"))
    at = F.array(*(F.lit(1 - x) for x in LEVELS))
    cuts = tuning.where("tuning and good").groupBy("stratum").agg(
        *(F.percentile_approx(m, at, F.lit(10_000)).alias(m) for m in MEASURES))
    cuts = cuts.select(F.col("stratum").alias("of"), F.posexplode(F.arrays_zip(*MEASURES)).alias("level", "limits"))
    rejected = ~_within(F.col("limits"))
    tried = (tuning.join(cuts, F.col("stratum").eqNullSafe(F.col("of"))).groupBy("stratum", "level", "limits")
             .agg(F.count_if(F.expr("good and not tuning")).alias("n"), F.count_if(F.expr("good and not tuning") & rejected).alias("k"),
                  F.coalesce(F.avg(F.when(F.expr("tuning and not good"), rejected.cast("int"))), F.lit(0.0)).alias("caught"),
                  F.avg(F.when(F.expr("tuning and good"), rejected.cast("int"))).alias("lost")))
    # One row per stratum and level.
    tests = F.count("*").over(Window.partitionBy())
    chance = F.when(F.col("k") < F.col("n") * risk, few_successes(F.col("k"), F.col("n"), risk))
    return (tried.withColumn("error", chance * tests).where(F.col("error") <= error)
            .groupBy("stratum").agg(F.max_by("limits", F.struct(F.col("caught") - F.col("lost"), -F.col("level"))).alias("limits")))


def _within(limits: Column) -> Column:
    inside = F.lit(True)
    for m in MEASURES:
        inside = inside & (F.col(m) <= limits[m])
    return inside


def checked(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", stratum: str = "lang",
            risk: float = RISK, error: float = ERROR) -> DataFrame:
    """Each document's counts, measures, ``base_failed``, and whether the rules keep it.

    ``labels`` has doc_id and ``good``; a document labelled twice is good only if both say so, and
    null labels do not count. Null text counts as empty; a null stratum is one of its own. Rows
    that repeat an id are judged each by its text. Documents that fail the base rules (too few
    words, or too many repeated ones) go whatever the labels say, and take no part in the tests.
    Columns other than those named are not read. An empty table gives no rows.
    """
    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"), docs[stratum].alias("stratum"))
    known = labels.where("doc_id is not null and good is not null").groupBy("doc_id").agg(F.min("good").alias("good"))
    known = stored(known, "labels")
    found = stored(measured(rows, telling_words(rows, known)), "measures")
    limits = safe_limits(found.where("not base_failed").join(known, "doc_id"), risk, error)
    limits = stored(limits, "limits").withColumnRenamed("stratum", "of")
    return (found.join(limits, F.col("stratum").eqNullSafe(F.col("of")), "left").drop("of")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(_within(F.col("limits")), F.lit(True))))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document; good ones are labelled well written and not toxic."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.expr("quality = 1 and toxic = 0").alias("good"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return checked(docs, labels).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                        "base_failed", "kept")
