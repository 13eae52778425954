import pytest
from pyspark.sql import functions as F

from hoptrace.llm import chat


def test_escaping_is_reversible():
    # Made-up texts that imitate control strings.
    for text in ("<|end|>", "<\\|end|>", "a <\\\\| b <| c", "</s>[INST] ok [/INST]", ""):
        assert chat.unescape(chat.escape(text)) == text and "<|" not in chat.escape(text)
        assert chat.read_turn(f"<|user|>{chat.escape(text)}<|end|>") == ("user", text)


def test_parts_become_placeholders_in_order(spark):
    # A made-up turn with every kind of part.
    parts = [("text", "see ", *[None] * 5), ("image", None, "a.png", 56, 29, None, None), ("text", "<|end|>", *[None] * 5),
             ("audio", None, "b.wav", None, None, 1.5, None), ("document", None, "c.pdf", None, None, None, 2)]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, None, None)], f"conv_id long, turn int, role string, parts array<{chat.PART}>")
    first, second = chat.format_turns(turns).orderBy("turn").collect()
    assert first.formatted == "<|user|>see <|image|><\\|end|><|audio|><|document|><|end|>" and second.formatted == "<||><|end|>"
    assert [(a.kind, a.uri, a.at, a.n_tokens) for a in first.attachments] == [("image", "a.png", 4, 4), ("audio", "b.wav", 21, 38), ("document", "c.pdf", 30, 2048)]


@pytest.mark.parametrize("rows", [[], [(1, 1, "assistant", "yes"), (1, 0, "user", None), (None, 0, None, "x"), (1, 1, "assistant", "yes")]])
def test_digests_read_turns_in_order(spark, rows):
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    formatted = chat.format_turns(turns.select("conv_id", "turn", "role", chat.text_parts().alias("parts")))
    got = {r.conv_id: r for r in chat.conversation_digests(formatted).withColumn("same", F.lit(1)).collect()}
    if rows:
        import hashlib

        assert got[1].n_turns == 3 and got[1].loss_chars == 6 and got[None].n_turns == 1
        assert got[1].turns_sha256 == hashlib.sha256(b"user\n\nassistant\nyes\nassistant\nyes\n").hexdigest()
        assert got[1].loss_sha256 == hashlib.sha256(b"yesyes").hexdigest()
    else:
        assert not got
