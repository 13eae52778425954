"""Quality rules for documents, with cutoffs whose false rejections are bounded.

Fixed rules reject texts that are very short or repeat themselves. A further
cutoff on a junk score is chosen per stratum (language) from labelled
documents: a cutoff qualifies only if an exact binomial test shows, with all
tests of all strata corrected for together, that it rejects no more than the
tolerated share of good documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoptrace.llm.tables import documents, written
from hoptrace.operators.common import bounded_broadcast

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
N_CUTOFFS = 50


def without(text: str, characters: str) -> Column:
    return F.translate(F.col(text), characters, "")


def add_statistics(docs: DataFrame) -> DataFrame:
    """Add the struct column ``stats`` computed from ``text`` alone, without moving rows.

    Fields: n_words, word_chars, n_symbols, n_dup_lines (lines with a word that
    equal an earlier line) and n_repeat_words (words covered by three-word
    windows that occur at least twice). A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.expr("CASE WHEN `#bare` = '' THEN array() ELSE split(`#bare`, '[ \\\\t\\\\n\\\\x0B\\\\f\\\\r]+') END")
    lines = F.filter(F.split("#text", "\n"), lambda line: F.translate(line, SPACE, "") != "")
    windows = F.expr("CASE WHEN size(`#words`) > 2 THEN transform(sequence(1, size(`#words`) - 2), "
                     "i -> xxhash64(`#words`[i - 1], `#words`[i], `#words`[i + 1])) END")
    # Equal windows become neighbours; most texts have none and skip the sort.
    sorted_windows = F.expr("CASE WHEN size(array_distinct(`#windows`)) < size(`#windows`) "
                            "THEN array_sort(transform(`#windows`, (w, i) -> struct(w AS w, i AS i))) END")
    repeated = F.expr("array_sort(filter(transform(`#sorted`, (x, i) -> CASE WHEN x.w = get(`#sorted`, i - 1).w "
                      "OR x.w = get(`#sorted`, i + 1).w THEN x.i END), i -> i IS NOT NULL))")
    covered = F.expr("aggregate(`#repeated`, struct(0 AS n, -3 AS last), "
                     "(a, i) -> struct(a.n + least(3, i - a.last) AS n, i AS last)).n")
    bare = F.expr("trim(BOTH ' \\t\\n\\u000B\\u000C\\r' FROM `#text`)")
    return (docs.withColumn("#text", text).withColumn("#bare", bare).withColumn("#words", words).withColumn("#lines", lines)
            .withColumn("#windows", windows).withColumn("#sorted", sorted_windows).withColumn("#repeated", repeated)
            .withColumn("stats", F.struct(
                F.size("#words").cast("long").alias("n_words"),
                F.length(without("#text", SPACE)).cast("long").alias("word_chars"),
                (F.length("#text") - F.length(without("#text", SYMBOLS))).cast("long").alias("n_symbols"),
                (F.size("#lines") - F.size(F.array_distinct("#lines"))).cast("long").alias("n_dup_lines"),
                F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words")))
            .drop("#text", "#bare", "#words", "#lines", "#windows", "#sorted", "#repeated"))


def base_failed() -> Column:
    """Fewer than 50 words, or more than half of them in repeated windows."""
    return (F.col("stats.n_words") < 50) | (100 * F.col("stats.n_repeat_words") > 50 * F.col("stats.n_words"))


def junk_score() -> Column:
    """The larger of the symbols' share of characters and the repeated windows' share of words, from 0 to 1."""
    return F.greatest(F.col("stats.n_symbols") / F.greatest("stats.word_chars", F.lit(1)),
                      F.col("stats.n_repeat_words") / F.greatest("stats.n_words", F.lit(1)))


def stratum() -> Column:
    return F.coalesce("lang", F.lit(""))


def binomial_tail(n: str, k: str, false_rate: float) -> Column:
    """Exact P(X <= k) of a binomial with ``n`` trials, summed as logarithms; 1 where ``k`` exceeds the mean."""
    rate = f"{false_rate}D"  # a plain literal would be a decimal and round the quotient
    term = f"(a.term + ln({n} - i + 1) - ln(i) + ln({rate} / (1 - {rate})))"
    return F.expr(f"""CASE WHEN {k} > {n} * {rate} THEN 1.0D ELSE exp(aggregate(
        CASE WHEN {k} > 0 THEN sequence(1L, {k}) ELSE array() END,
        struct({n} * ln(1 - {rate}) AS term, {n} * ln(1 - {rate}) AS total),
        (a, i) -> struct({term} AS term, greatest(a.total, {term}) + ln(1 + exp(-abs(a.total - {term}))) AS total)).total) END""")


def fit_cutoffs(scored: DataFrame, labels: DataFrame, false_rejections: float = 0.02, error: float = 0.05) -> DataFrame:
    """The lowest safe cutoff of each stratum: ``stratum`` and ``cutoff``.

    ``scored`` has doc_id, stratum, junk; ``labels`` has doc_id and quality (1:
    good). With probability 1 - ``error`` no stratum's cutoff rejects more than
    ``false_rejections`` of its good documents. A stratum with too few labels
    to show this gets no cutoff.
    """
    good = labels.filter("quality = 1").select("doc_id").distinct()
    held_out = scored.join(good, "doc_id")
    # Good documents at or above each step of the score, then a running count from the top.
    steps = held_out.groupBy("stratum", F.least(F.floor(F.col("junk") * N_CUTOFFS), F.lit(N_CUTOFFS)).alias("step")).agg(F.count("*").alias("n"))
    strata = steps.groupBy("stratum").agg(F.sum("n").alias("good"))
    grid = strata.withColumn("step", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(N_CUTOFFS).cast("long"))))
    rejected = F.coalesce(F.sum("n").over(Window.partitionBy("stratum").orderBy(F.desc("step"))), F.lit(0))
    tested = (grid.join(steps, ["stratum", "step"], "left").withColumn("rejected", rejected)
              .withColumn("p", binomial_tail("good", "rejected", false_rejections)))
    n_tests = strata.agg((F.count("*") * N_CUTOFFS).alias("n_tests"))
    return (tested.join(F.broadcast(n_tests)).filter(F.col("p") <= error / F.col("n_tests"))
            .groupBy("stratum").agg((F.min("step") / N_CUTOFFS).alias("cutoff")))


def kept() -> Column:
    return ~F.col("base_failed") & (F.col("junk") < F.coalesce("cutoff", F.lit(2.0)))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, lang): its statistics, ``base_failed``, ``junk``, ``cutoff`` and ``kept``.

    A null text is empty and fails; a null language is a stratum of its own;
    repeated rows are judged each. Without labels only the fixed rules hold.
    """
    stats = written(add_statistics(docs.select("doc_id", "text", "lang")).select(
        "doc_id", stratum().alias("stratum"), "stats", base_failed().alias("base_failed"), junk_score().alias("junk")), "text-statistics")
    cutoffs = bounded_broadcast(written(fit_cutoffs(stats, labels), "cutoffs"))
    return stats.join(cutoffs, "stratum", "left").select("doc_id", "stats.*", "base_failed", kept().alias("kept"), "junk", "cutoff")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows and columns of ``docs`` that the rules keep; see :func:`judge_documents`."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "lang")]
    rest = F.struct(*others) if others else F.lit("")
    # Written once: the fit and the filter read the scores, and the filter can't be moved into their expressions.
    scored = written(add_statistics(docs.select("doc_id", "text", "lang", rest.alias("rest"))).select(
        "doc_id", "text", "lang", "rest", "stats", stratum().alias("stratum"), base_failed().alias("base_failed"), junk_score().alias("junk")), "scored")
    cutoffs = bounded_broadcast(written(fit_cutoffs(scored, labels), "cutoffs"))
    left = scored.join(cutoffs, "stratum", "left").filter(kept())
    return left.select(*[F.col(f"rest.{c}" if c in others else c) for c in docs.columns])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    return judge_documents(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
