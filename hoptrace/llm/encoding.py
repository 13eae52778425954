"""Token encoding with a bounded memory of text chunks that were encoded before.

The merges of a byte-pair vocabulary never cross the borders that its
pre-tokenizer sets. A text can therefore be cut at white space into chunks
that are encoded on their own, and a chunk seen before needs no second
encoding. The ids equal those of encoding the whole text.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterator

# White space as the vocabularies' split patterns understand it (Unicode White_Space).
WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ʯ"  # each is one letter in lower case, too
ALNUM = f"0-9{LETTERS}"
MARKS = r"!-/:-@\[-`{-~"  # ASCII punctuation

# No token crosses these borders: before white space that precedes a word, and from a letter or digit to punctuation.
SAFE_CHUNK = re.compile(f" ?[{ALNUM}]+(?![^{MARKS}{WHITE}])| ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")

ONE_WORD = re.compile(f" ?[{LETTERS}]+")

# A place to cut very long texts before encoding: a single space between two words.
BORDER = re.compile(f"(?<=[{ALNUM}]) (?=[{ALNUM}])")

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"


def vocabulary_path(file_name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


def safe_pieces(text: str, most_chars: int = 1_000_000) -> Iterator[str]:
    """The text in pieces of about ``most_chars`` characters, cut where no token can cross.

    A stretch without such a place stays whole, however long it is.
    """
    start = 0
    while len(text) - start > most_chars and (border := BORDER.search(text, start + most_chars)):
        yield text[start:border.start()]
        start = border.start()
    yield text[start:]


class ChunkMemory(dict):
    """What ``encode`` makes of a chunk, computed at its first use; emptied once it holds ``most`` chunks."""

    def __init__(self, encode: Callable[[str], object], most: int):
        super().__init__()
        self._encode, self._most = encode, most

    def __missing__(self, chunk: str) -> object:
        if len(self) >= self._most:
            self.clear()
        value = self[chunk] = self._encode(chunk)
        return value


class ChunkEncoder:
    """Encodes texts with a ``tokenizers`` vocabulary file, chunk by chunk.

    Strings of special tokens inside a text become their special ids, as the
    vocabulary file asks for.
    """

    def __init__(self, path: str, most_chunks: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._special = {t.content: i for i, t in self._tokenizer.get_added_tokens_decoder().items()}
        longest_first = sorted(self._special, key=len, reverse=True)
        self._cut_special = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if longest_first else None
        self._spelling = {ord(c): self._words(c)[0] for c in map(chr, range(0x2B0)) if ONE_WORD.fullmatch(c)}
        self._spelling[ord(" ")] = self._words(" a")[0][:-1]
        self._ids = ChunkMemory(lambda chunk: struct.pack(f"<{len(i := self._encode(chunk))}I", *i), most_chunks)
        self._counts = ChunkMemory(lambda chunk: len(self._encode(chunk)), most_chunks)

    def _words(self, chunk: str) -> list[str]:
        """The words that the vocabulary's merges apply to, in its own spelling of bytes."""
        t = self._tokenizer
        text = t.normalizer.normalize_str(chunk) if t.normalizer else chunk
        return [word for word, _ in t.pre_tokenizer.pre_tokenize_str(text)]

    def _encode(self, chunk: str) -> list[int]:
        """The ids of one chunk: the library's own steps without the bookkeeping of a full encoding."""
        if ONE_WORD.fullmatch(chunk):
            words = [chunk.translate(self._spelling)]  # letters are spelled one by one
        elif chunk in self._special:
            return [self._special[chunk]]
        else:
            words = self._words(chunk)
        return [token.id for word in words for token in self._tokenizer.model.tokenize(word)]

    def chunks(self, text: str) -> list[str]:
        """The text cut where no token can cross; joined, the chunks give the text again."""
        parts = self._cut_special.split(text) if self._cut_special else [text]
        if len(parts) == 1:
            return SAFE_CHUNK.findall(text)
        return [c for i, part in enumerate(parts) for c in ([part] if i % 2 else SAFE_CHUNK.findall(part))]

    def encode_bytes(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join(b"".join(map(self._ids.__getitem__, self.chunks(p))) for p in safe_pieces(text))

    def count_batch(self, texts: list[str]) -> list[int]:
        """The number of ids of each text."""
        return [sum(map(self._counts.__getitem__, self.chunks(text))) for text in texts]


_ENCODERS: dict[str, ChunkEncoder] = {}


def encoder(path: str) -> ChunkEncoder:
    """The encoder of a vocabulary file; a Python worker loads each file once and keeps its chunks between tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = ChunkEncoder(path)
    return _ENCODERS[path]
