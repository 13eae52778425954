import random
import re
from collections import Counter, defaultdict

from hoptrace.llm.collocations import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, f long, size string"


def plain_collocations(docs: list[tuple[str | None, str | None]], least: int, most: int) -> set[tuple]:
    """The same ranking from counts of all phrases."""
    counts, result = defaultdict(Counter), set()
    for text, lang in docs:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= least}
        ranked = []
        for p, a in frequent.items():
            around = [b for q, b in frequent.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if len(p) > 1 and not any(100 * b >= 80 * a for b in around):
                score, k = min((2_000_000 * a // (f[p[:i]] + f[p[i:]]), i) for i in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(c for p, c in f.items() if len(p) == 1)
        result |= {(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:most], 1)}
    return result


def made_up_docs() -> list[tuple[str | None, str | None]]:
    draw = random.Random(13)
    words = ["ra", "To", "mi", "sel", "vun", "é", " ", "x" * 300]
    texts = [" ".join(draw.choices(words, [8, 7, 5, 3, 2, 1, 1, 1], k=draw.randint(1, 40))) for _ in range(300)]
    texts = [t.replace("sel ", "sel, ").replace("vun ", "vun\n\t ") for t in texts] + ["all rights reserved by the invented licence holders"] * 35
    return [(t, [None, "en", "de"][i % 3]) for i, t in enumerate(texts)] + [(None, "en"), ("", None), (" .\n", "fr"), ("ra " * 20_000, "en")]


def test_phrases_equal_counts_of_all_phrases(spark):
    docs = made_up_docs()
    rows = spark.createDataFrame([(i, text, lang, "", 1, "") for i, (text, lang) in enumerate(docs)], SCHEMA).repartition(4)
    found = [tuple(r)[:8] for r in collocations(rows, 10, 80, 25).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_collocations(docs, 10, 25)


def test_fixed_passages_are_compacted(spark):
    line = "all rights reserved by the invented licence holders"
    docs = [(1, f"{line}. ra to. " * 40 + "licence holders are sel", "en", "", 1, "")]
    found = {r.phrase: r.passage_words for r in collocations(spark.createDataFrame(docs, SCHEMA)).collect()}
    words = line.split()
    assert found == {**{" ".join(words[i:i + 4]): 8 for i in range(5)}, "ra to": None}


def test_no_documents_give_no_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
