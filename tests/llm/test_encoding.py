import struct
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from hoptrace.llm import encoding, packing, token_counts, token_files


def whole(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [encoding.BYTE_VOCABULARY, encoding.WORD_VOCABULARY])
def test_chunks_give_the_ids_of_the_whole_text(vocabularies, name):
    path = vocabularies(name)
    texts = ["", " ", "  a  b \n\n c", "a  <|endoftext|>  b c", "it's we'll 'S #'s ab.'s", "é é x́", "x1.5,b"]
    texts += [f"a{chr(i)}b {chr(i)} c{chr(i)}{chr(i)}.d {chr(i)}  x" for i in range(0x2100)]
    tokenizer, encoder = Tokenizer.from_file(path), encoding.ChunkEncoder(path)
    for text in texts:
        assert np.frombuffer(encoder.encode_bytes(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_long_texts_are_cut_without_loss():
    text = "some words, then more " * 50
    pieces = list(encoding.safe_pieces(text, 100))
    assert "".join(pieces) == text and len(pieces) > 5


def test_counts(spark, vocabularies, odd_docs, no_docs):
    path = vocabularies(encoding.BYTE_VOCABULARY)
    texts = odd_docs.select("doc_id", "text").collect()
    got = token_counts.count_tokens(odd_docs, path, batch_chars=1000).collect()
    assert sorted(map(tuple, got)) == sorted((i, len((t or "").encode()), len(whole(path, t))) for i, t in texts)
    assert token_counts.count_tokens(no_docs, path).count() == 0


def test_token_files_round_trip(spark, vocabularies, odd_docs, no_docs, tmp_path):
    path = vocabularies(encoding.WORD_VOCABULARY)
    token_files.write_token_files(odd_docs, path, 1, f"{tmp_path}/data", file_bytes=20_000)
    rows = token_files.with_global_start(token_files.read_index(spark, f"{tmp_path}/data")).orderBy("start").collect()
    expected, start = [], 0
    for doc_id, text in sorted(((r.doc_id, r.text) for r in odd_docs.collect()), key=lambda r: r[0]):
        ids = [*whole(path, text), 1]
        expected.append((doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))))
        start += len(ids)
    assert [(r.doc_id, r.start, r.n_tokens, r.ids_crc32) for r in rows] == expected
    assert len({r.file for r in rows}) > 1
    token_files.write_token_files(no_docs, path, 1, f"{tmp_path}/none")
    assert token_files.read_index(spark, f"{tmp_path}/none").count() == 0


def test_damaged_record_is_noticed():
    data = bytearray(token_files.frame(7, np.array([1, 2, 70_000])) + b"\n")
    assert [(r[2], r[3].tolist()) for r in token_files.records(bytes(data))] == [(7, [1, 2, 70_000])]
    data[20] ^= 1  # made-up damage
    with pytest.raises(ValueError):
        list(token_files.records(bytes(data)))


def fewest_sequences(histogram, room):
    """No packing needs fewer: items over half the room never share a sequence, smaller ones fill what those leave."""
    bounds = []
    for least in range(room // 2 + 1):
        alone = sum(n for k, n in histogram.items() if k > room - least)
        large = [(k, n) for k, n in histogram.items() if room / 2 < k <= room - least]
        small = sum(k * n for k, n in histogram.items() if least <= k <= room / 2)
        bounds.append(alone + sum(n for _, n in large) + max(0, -(-(small - sum((room - k) * n for k, n in large)) // room)))
    return max(bounds)


def test_patterns_place_every_item():
    draw = np.random.default_rng(0)
    histogram = {int(k): int(n) for k, n in zip(range(1, 129), draw.integers(0, 400, 128), strict=True) if n}
    used, placed = {}, dict.fromkeys(histogram, 0)
    for size, first, last, sequence, per in packing.places(histogram, 128):
        assert first == placed[size]
        placed[size] = last
        for rank in range(last - first):
            used[sequence + rank // per] = used.get(sequence + rank // per, 0) + size
    assert placed == histogram and max(used.values()) <= 128
    assert len(used) <= 1.005 * fewest_sequences(histogram, 128)


def test_packing_keeps_every_id(spark, vocabularies, odd_docs, no_docs):
    path = vocabularies(encoding.BYTE_VOCABULARY)
    pieces = packing.pack_documents(odd_docs.dropDuplicates(["doc_id"]), path).toPandas()
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == [*whole(path, texts[doc_id]), 1]
    assert set(pieces.doc_id) == set(texts)
    ordered = pieces.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id").length.cumsum() - ordered.length == ordered.offset).all()
    assert pieces.groupby("sequence_id").length.sum().max() <= 2048
    assert packing.pack_documents(no_docs, path).count() == 0
