"""Detection of benchmark items in documents, also where numbers, units or names were changed.

Texts are reduced to templates: numbers, units after them and names become
typed placeholders. A placeholder also says how far back the same word stood
last within the window, so two windows are equal exactly if their other words
are and their slots correspond one to one, whatever stands before them. Windows
are then hash-joined. Texts
are compared without regard to case as well, since capitals hide what is a name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoptrace.llm.tables import documents, written
from hoptrace.operators.common import bounded_broadcast, fits_broadcast

WINDOW = 8  # words
LEAST_LITERAL = 4  # words of a benchmark window that are no placeholders
LEAST_WINDOWS = 6  # that a document shares with an item, or all of one form if there are fewer
BROADCAST_BYTES = 4 << 20  # of stored benchmark text; its windows take some twenty times as much in memory
UNITS = "km m cm mm kg g mg lb l ml s sec min h hour hours minute minutes second seconds day days year years mile miles dollars euros percent"


def with_forms(texts: DataFrame) -> DataFrame:
    """Each row of ``texts`` with ``text`` as spaced words and, if that differs, once more in small letters (``form`` 0 and 1)."""
    spaced = texts.withColumn("text", F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[^\p{L}\p{M}\p{N}]+", " ")))
    small = F.replace(F.lower("text"), F.lit("ß"), F.lit("ss"))  # in capitals, ß is written SS
    forms = F.posexplode(F.array_distinct(F.array("text", small))).alias("form", "text")
    return spaced.select(*[c for c in texts.columns if c != "text"], forms)


def with_first(texts: DataFrame) -> DataFrame:
    """Add ``#words``, the spaced words of ``text``, and ``#first``, what each is at the start of a window.

    That is the word itself or ``#0`` for a number, ``^0`` for a name and ``@0``
    for a unit. A name is any word with a capital letter, so a text in small
    letters has none.
    """
    units = ", ".join(f"'{u}'" for u in UNITS.split())
    # Words hold letters, marks and digits only, so those that begin with a digit sort before ':'.
    first = f"transform(`#words`, w -> CASE WHEN w < ':' THEN '#0' WHEN w != lower(w) THEN '^0' WHEN w IN ({units}) THEN '@0' ELSE w END)"
    return texts.withColumn("#words", F.split("text", " ")).withColumn("#first", F.expr(first))


def with_template(texts: DataFrame) -> DataFrame:
    """Add ``#first``, ``template`` and ``#reach``, arrays with an entry for each of the spaced words ``text``.

    ``template`` has what a word is within a window: units are placeholders
    after a number only, and a placeholder has the distance to the same word
    before it (0: none near). ``#reach`` has the place, from 1, it leads to.
    """
    back = f"array_position(reverse(slice(`#words`, greatest(i - {WINDOW - 2}, 1), least(i, {WINDOW - 1}))), w)"
    template = f"""transform(`#words`, (w, i) -> CASE
        WHEN get(`#first`, i) = w OR get(`#first`, i) = '@0' AND NOT coalesce(get(`#words`, i - 1) < ':', false) THEN w
        ELSE concat(substring(get(`#first`, i), 1, 1), {back}) END)"""
    reach = "transform(template, (t, i) -> CASE WHEN substring(t, 1, 1) IN ('#', '^', '@') THEN i + 1 - int(substring(t, 2)) ELSE i + 1 END)"
    return with_first(texts).withColumn("template", F.expr(template)).withColumn("#reach", F.expr(reach)).drop("#words")


def window_hash(at: str) -> str:
    """SQL for the hash of the window at place ``at``, from 1: placeholders lead to words of the window only."""
    rest = f"slice(template, {at} + 1, {WINDOW - 1})"
    cut = f"transform({rest}, (t, j) -> CASE WHEN get(`#reach`, {at} + j) < {at} THEN concat(substring(t, 1, 1), '0') ELSE t END)"
    return (f"xxhash64(get(`#first`, {at} - 1), CASE WHEN array_min(slice(`#reach`, {at} + 1, {WINDOW - 1})) >= {at} "
            f"THEN {rest} ELSE {cut} END)")


def rough_hash(at: str) -> str:
    """Like :func:`window_hash`, but placeholders only have a type: windows that are equal there are equal here."""
    return f"xxhash64(slice(`#first`, {at}, {WINDOW}))"


def windows(docs: DataFrame, rough: bool) -> DataFrame:
    """Every window of both forms of ``docs`` (doc_id, text) as a row: doc_id and its hash, ``rough`` or ``window``."""
    texts = with_forms(docs.select("doc_id", "text"))
    # Each array is named twice or more, else the optimizer would compute it anew for every window.
    starts = f"CASE WHEN size(`#first`) >= {WINDOW} THEN sequence(1, size(`#first`) - {WINDOW - 1}) END"
    if rough:
        return with_first(texts).select("doc_id", F.explode(F.expr(f"transform({starts}, i -> {rough_hash('i')})")).alias("rough"))
    ready = f"CASE WHEN size(template) = size(`#reach`) THEN {starts} END"
    return with_template(texts).select("doc_id", F.explode(F.expr(f"transform({ready}, i -> {window_hash('i')})")).alias("window"))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """The telling windows of ``benchmark`` (item_id, text): item_id, form, at, window, rough, n_windows (of the form).

    Items of equal text count as the one of the smallest item_id. Windows
    mostly of placeholders fit anything and are left out.
    """
    items = benchmark.filter("text IS NOT NULL").groupBy("text").agg(F.min("item_id").alias("item_id"))
    literal = F.expr(f"size(filter(slice(template, at + 1, {WINDOW}), w -> substring(w, 1, 1) NOT IN ('#', '^', '@'))) >= {LEAST_LITERAL}")
    hashes = F.expr(f"explode(CASE WHEN size(template) >= {WINDOW} THEN sequence(0, size(template) - {WINDOW}) END)").alias("at")
    telling = with_template(with_forms(items)).select("item_id", "form", "template", "#first", "#reach", hashes).filter(literal)
    keyed = telling.select("item_id", "form", "at", F.expr(window_hash("(at + 1)")).alias("window"), F.expr(rough_hash("(at + 1)")).alias("rough"))
    return keyed.join(keyed.groupBy("item_id", "form").agg(F.count("*").alias("n_windows")), ["item_id", "form"])


def shared_items(found: DataFrame, known: DataFrame, window: str) -> DataFrame:
    """Items of which the windows ``found`` (doc_id, ``window``) hold enough: doc_id, item_id, n_shared."""
    of_form = [F.max(F.when(F.col("form") == form, F.col("n_windows"))).alias(f"of_form_{form}") for form in (0, 1)]
    places = found.join(known, window).groupBy("doc_id", "item_id", "at").agg(*of_form)
    whole = [F.coalesce(F.count(c) == F.max(c), F.lit(False)) for c in ("of_form_0", "of_form_1")]
    return (places.groupBy("doc_id", "item_id").agg(F.count("*").alias("n_shared"), (whole[0] | whole[1]).alias("whole"))
            .filter((F.col("n_shared") >= LEAST_WINDOWS) | F.col("whole")).drop("whole"))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that documents contain: doc_id, item_id and n_shared, the item's windows found in the document.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Null texts
    hold nothing; rows without doc_id are not reported; rows that share a
    doc_id are judged together. An item shorter than a window cannot be found.
    """
    known = benchmark_windows(benchmark)
    known = F.broadcast(known) if fits_broadcast(benchmark, BROADCAST_BYTES) else known
    docs = docs.filter("doc_id IS NOT NULL")
    # The rough comparison is cheap and misses nothing; what stands for what is compared in the documents it leaves.
    likely = written(shared_items(windows(docs, rough=True), known, "rough").select("doc_id").distinct(), "likely-leaks")
    return shared_items(windows(docs.join(bounded_broadcast(likely), "doc_id", "left_semi"), rough=False), known, "window")


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; rows without doc_id stay."""
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return find_leaks(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
