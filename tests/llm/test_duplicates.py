import random
import re
from collections import Counter

from hoptrace.llm import components, near_duplicates, sharding, substrings

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r.node: r.root for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(1, 41), 0), **dict.fromkeys(range(101, 140), 100)}


def test_groups_equal_brute_force(spark, odd_docs, no_docs):
    docs = {r.doc_id: WORD.findall((r.text or "").lower()) for r in odd_docs.collect()}
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set() for i, w in docs.items()}
    expected = {i: min([i, *(j for j in sets if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]))]) for i in sets}
    got = {r.doc_id: (r.component_id, r.n_shingles) for r in near_duplicates.group_near_duplicates(odd_docs).collect()}
    assert got == {i: (expected[i], len(sets[i])) for i in sets} and expected[2] == 0
    assert near_duplicates.group_near_duplicates(no_docs).count() == 0


def test_variants_of_one_text_are_grouped_through_any_link(spark):
    """Made-up variants whose similarities lie on both sides of the threshold, so that many links miss a bucket's centre."""
    draw, base = random.Random(5), [f"w{i}" for i in range(150)]
    texts = [[f"v{draw.random()}" if draw.random() < draw.choice([0.005, 0.02, 0.03]) else w for w in base] for _ in range(160)]
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in texts]
    links = [(a, b) for b in range(len(sets)) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = list(range(len(sets)))
    while any(expected[a] != expected[b] for a, b in links):
        for a, b in links:
            expected[a] = expected[b] = min(expected[a], expected[b])
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert got == dict(enumerate(expected)) and 10 < len(set(expected)) < 150


def test_repeats_equal_brute_force(spark, odd_docs, no_docs):
    rows = [(r.doc_id, WORD.findall(r.text or "")) for r in odd_docs.collect()]
    for length in (3, 35):
        starts = Counter(tuple(w[i:i + length]) for _, w in rows for i in range(len(w) - length + 1))
        expected = []
        for doc_id, words in rows:
            covered = {j for i in range(len(words) - length + 1) if starts[tuple(words[i:i + length])] > 1 for j in range(i, i + length)}
            expected.append((doc_id, len(words), len(covered), " ".join(w for i, w in enumerate(words) if i not in covered)))
        assert sorted(map(tuple, substrings.remove_repeats(odd_docs, length).collect())) == sorted(expected)
    assert substrings.remove_repeats(no_docs).count() == 0


def test_shards_hold_every_row_once(spark, odd_docs, no_docs):
    rows = sharding.shard_documents(odd_docs, 5).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text) for r in odd_docs.collect())
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(5)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
    assert sharding.shard_documents(no_docs, 5).count() == 0
