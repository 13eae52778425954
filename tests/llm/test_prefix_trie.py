import hashlib
import random
import re
from collections import defaultdict

from hoptrace.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string, name_a string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """The same nodes from a dictionary of all prefixes."""
    members, below = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
    for node in members:
        for d in range(len(node) + 1):
            below[node[:d]].add(node)
    result = set()
    for node, convs in members.items():
        children = [x for x in below[node] if len(x) == len(node) + 1]
        leaves = [x for x in below[node] if below[x] == {x}]
        saved = sum((len(members[x]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", x[-1][1])) for x in below[node] if x)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        result.add((min(convs), len(node), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return result


def test_trie_equals_a_dictionary_of_prefixes(spark):
    # Made-up chat turns: few distinct ones, so that many conversations begin alike; 600 are identical.
    draw = random.Random(11)
    turns = [("user", "hello there"), ("user", ""), ("assistant", "how can I help you\ttoday"), ("assistant", "yes"), ("", "no role here")]
    made_up = {c: [draw.choice(turns) for _ in range(draw.randint(0, 5))] for c in range(-3, 90)}
    made_up |= {c: turns[:3] for c in range(1000, 1600)}
    rows = [(c, n, role or None, text or None, "x", "y") for c, said in made_up.items() for n, (role, text) in enumerate(said)]
    ids = spark.createDataFrame([(c,) for c in made_up], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, TURNS).repartition(5), ids).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == plain_trie(made_up)


def test_null_turns_come_first_and_repeated_rows_count(spark):
    rows = [(1, None, "user", "a b", "", ""), (1, 2, "user", "c", "", ""), (1, 2, "user", "c", "", ""), (2, 0, "user", "a b", "", ""), (None, 0, "user", "lost", "", "")]
    found = {(r.conv_id, r.depth): r for r in prefix_trie(spark.createDataFrame(rows, TURNS)).collect()}
    assert set(found) == {(1, 0), (1, 1), (1, 2), (1, 3)}
    assert (found[1, 1].n_convs, found[1, 1].saved_tokens, found[1, 0].saved_tokens) == (2, 2, 2)


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
