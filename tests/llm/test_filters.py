import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hoptrace.llm import decontamination, quality, secrets

from .conftest import made_up_text

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_statistics(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    covered = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_statistics_equal_a_plain_count(spark, odd_docs):
    extra = [(100, "a b c a b c d\na b\n\na b\n x\u000b#$ y z ", "en", None, None, ""), (101, "\n\n", None, None, None, ""),
             *((102 + i, t, None, None, None, "") for i, t in enumerate(["fast or fast or stiff", "f", "ff f", "\fa b a b a\f", "\f"]))]  # made up
    docs = odd_docs.unionAll(spark.createDataFrame(extra, odd_docs.schema))
    for row in quality.add_statistics(docs).collect():
        assert tuple(row.stats) == plain_statistics(row.text), row.doc_id


def test_cutoffs_bound_false_rejections(spark):
    # Made-up scores: good documents below 0.1, except one in a hundred; the second language has too few labels.
    rows = [(i, "en" if i < 4000 else "de", 0.5 if i % 100 == 0 else i % 10 / 100) for i in range(4020)]
    scored = spark.createDataFrame(rows, "doc_id long, stratum string, junk double")
    labels = spark.range(4020).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    cutoffs = {r.stratum: r.cutoff for r in quality.fit_cutoffs(scored, labels).collect()}
    assert set(cutoffs) == {"en"} and 0.09 < cutoffs["en"] <= 0.12
    assert quality.fit_cutoffs(scored, labels.filter("false")).count() == 0


def test_binomial_tail_is_exact(spark):
    from math import comb

    got = spark.createDataFrame([(50, 0), (50, 1), (400, 5)], "n long, k long").select("n", "k", quality.binomial_tail("n", "k", 0.02).alias("p")).collect()
    for n, k, p in got:
        assert p == (1.0 if k > n * 0.02 else pytest.approx(sum(comb(n, i) * 0.02**i * 0.98**(n - i) for i in range(k + 1))))


def test_quality_verdicts(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(0, 1), (None, None)], "doc_id long, quality int")
    verdicts = {r.doc_id: r.kept for r in quality.judge_documents(odd_docs, labels).collect()}
    assert verdicts[0] and not verdicts[4] and not verdicts[5] and not verdicts[8]
    left = quality.keep_good_documents(odd_docs, labels)
    assert left.columns == odd_docs.columns and {r.doc_id for r in left.collect()} == {i for i, k in verdicts.items() if k}
    assert quality.judge_documents(no_docs, labels).count() == 0


def test_known_shapes_of_secrets():
    # Made-up credentials.
    text = "é API_KEY: 'abc123' token=abc AKIA" + "Z9" * 8 + " " + "0f" * 12 + " secret:token: abcdefgh"
    assert [(k, text[s:e]) for s, e, k in secrets.find_spans(text)] == [
        ("assign", "API_KEY: 'abc123"), ("access", "AKIA" + "Z9" * 8), ("hex", "0f" * 12)]


def test_random_strings_are_told_from_words(spark):
    import base64
    import random

    docs = spark.createDataFrame([(i, made_up_text(i, 200)) for i in range(60)], "doc_id long, text string")
    ratio = secrets.train_ratio(secrets.labelled_samples(docs))
    draw = random.Random(5)
    keys = [base64.b64encode(draw.randbytes(24)).decode() for _ in range(300)]  # made-up keys, held out
    names = ["".join(draw.choice(["ra", "to", "mi", "sel", "vun"]) for _ in range(12)) for _ in range(300)]
    assert sum(bool(secrets.find_spans(k, ratio)) for k in keys) > 290
    assert sum(bool(secrets.find_spans(n, ratio)) for n in names) < 3
    assert not secrets.find_spans("4785380592391139", ratio)
    # Made-up paths, dates and file names of words that are not in the documents.
    for n in range(100):
        a, b, c = ("".join(draw.choice(["ra", "to", "mi", "sel", "vun"]) for _ in range(3)) for _ in range(3))
        day = f"{draw.randint(1990, 2030)}-{draw.randint(1, 12):02}-{draw.randint(1, 28):02}"
        for name in (f"{a}/{b}/{c}/{a}", f"/{a}/{b}_{c}", f"{a}_{b}_{day[:4]}", f"{a}-{day}", f"{day}_{a}_{b}", f"{a}/{day.replace('-', '/')}/{b}", f"{a}-{b}-v{n}", f"{a}+{b}+{c}"):
            assert not secrets.find_spans(name, ratio), name


def test_names_in_code_are_no_secrets(spark):
    import random
    import uuid

    docs = spark.createDataFrame([(i, made_up_text(i, 200)) for i in range(60)], "doc_id long, text string")
    ratio = secrets.train_ratio(secrets.labelled_samples(docs))
    draw = random.Random(6)
    # Made-up names of functions, classes and constants, of words that are not in the documents.
    for _ in range(200):
        words = ["".join(draw.choice(["ra", "to", "mi", "sel", "vun"]) for _ in range(3)) for _ in range(4)]
        pascal = "".join(w.title() for w in words)
        for name in (pascal, pascal[0].lower() + pascal[1:], "_".join(words).upper(), str(uuid.UUID(int=draw.getrandbits(128)))):
            assert not secrets.find_spans(name, ratio), name
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(draw.choices(letters, k=20)) for _ in range(300)]  # made-up keys
    assert sum(bool(secrets.find_spans(k, ratio)) for k in keys) > 290


def test_masking_keeps_rows_and_columns(spark, odd_docs, no_docs):
    ratio = secrets.train_ratio(secrets.labelled_samples(no_docs))
    added = spark.createDataFrame([(200, "my password=hunter22 ok", None, None, 1, None)], odd_docs.schema)  # made up
    masked = secrets.mask_secrets(odd_docs.unionAll(added), ratio)
    rows = {r.doc_id: r for r in masked.collect()}
    assert masked.columns == odd_docs.columns and rows[200].text == "my [secret] ok" and rows[200].n_chars == 14 and rows[4].text is None
    assert secrets.scan_documents(no_docs, ratio).count() == 0


def test_reworked_questions_are_found(spark, odd_docs, no_docs):
    # Made-up questions: the second document changes numbers, unit and names, the third mixes up who is who.
    item = "a train with Anna left at 9 and went 60 km to meet the bus of Bernd , then Anna paid 12 euros for both of them"
    docs = [(301, f"before it {item} and after"), (302, item.replace("Anna", "Carla").replace("60 km", "75 miles").replace("12", "30")),
            (303, item.replace("then Anna", "then Bernd")), (304, made_up_text(77, 100))]
    frame = spark.createDataFrame([(i, t, None, None, None, None) for i, t in docs], odd_docs.schema)
    benchmark = spark.createDataFrame([(1, item), (2, item), (3, None), (4, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(odd_docs.unionAll(frame), benchmark).collect()}
    assert {(301, 1), (302, 1)} <= found and not any(d == 304 or d < 300 for d, _ in found)
    assert decontamination.drop_leaks(odd_docs, benchmark).count() == odd_docs.count()
    assert decontamination.find_leaks(no_docs, benchmark).count() == 0


def test_copies_in_capitals_are_found(spark):
    # Made-up questions; the second consists of names only where it is written with capitals.
    items = [(1, "on which straße did the old baker sell 12 loaves of bread to the miller"), (2, "Who Wrote The Long Book About Seven Ships And One Whale")]
    copies = [(10 * i + k, f"before it {t} and after") for i, text in items for k, t in enumerate([text, text.upper(), text.lower()])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame([*copies, (99, made_up_text(78, 100).upper())], "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(d, d // 10) for d, _ in copies}


def test_words_before_a_copy_do_not_matter(spark):
    # Made-up questions, each after words that recur in it or turn its first word into a unit.
    items = [(1, "Tom has 3 apples and buys some more for all of his friends"), (2, "minutes after the bell rang the whole class went home"),
             (3, "once upon a time our dear Anna went to the old mill")]
    docs = [(1, f"Question 3: {items[0][1]}"), (2, f"it was 9 {items[1][1]}"), (3, f"said Anna {items[2][1]}")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark)
    whole = decontamination.find_leaks(spark.createDataFrame(items, "doc_id long, text string"), benchmark)
    assert {tuple(r) for r in found.collect()} == {tuple(r) for r in whole.collect()} and {r.item_id for r in found.collect()} == {1, 2, 3}
