"""Token ids of whole texts, with the ids of frequent words remembered."""

from __future__ import annotations

import ctypes
import os
import re
from array import array

import numpy as np
import pyarrow as pa

#: Words remembered by one Python process before the older half is dropped
#: (about 200 MB).
REMEMBERED_WORDS = 2_000_000


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


#: How byte-level vocabularies write a space.
SPACE = "\u0120"


#: The tokenizer's split pattern for text in Latin letters, digits and signs.
PIECE = re.compile(r"'(?:s|t|re|ve|m|ll|d)| ?[A-Za-zÀ-ÖØ-öø-ÿ]+| ?[0-9]+| ?[^\sA-Za-z0-9À-ÖØ-öø-ÿ]+|\s+(?!\S)|\s+")
#: Words with other signs than these are split by the tokenizer itself.
PLAIN = re.compile(r"[\x21-\x7E\nÀ-ÖØ-öø-ÿ]*")


def release_memory() -> None:
    """Give back to the system what earlier work left unused in this process:
    Spark goes on using its Python processes from one stage to the next."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: printable
    ones for themselves, the others for the code points from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printable))
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordCachedTokenizer:
    """Encodes texts with a byte-level BPE tokenizer, one word at a time.

    The tokenizer's split pattern always starts a new piece at a space that
    is followed by something visible, so a text's ids are those of its
    space-separated words joined together. New words are therefore encoded as
    one long text and told apart by the tokens that start with a space. A text
    with a space before other white space, or at its end, and a text that
    names one of the tokenizer's added tokens are encoded in one go.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._starts_word = np.zeros(self._tokenizer.get_vocab_size() + len(self._added), bool)
        for token, number in self._tokenizer.get_vocab(with_added_tokens=False).items():
            self._starts_word[number] = token[0] == SPACE
        # The same merges for pieces that are split and spelled out already.
        self._merges, self._letters = Tokenizer(self._tokenizer.model), {**byte_letters(), 0: "\0"}
        self._recent: dict[str, bytes | None] = {}
        self._older: dict[str, bytes | None] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: set[str]) -> None:
        """Remember the ids of new words; None for those that begin with white space."""
        known, older, first, inner = self._recent, self._older, [], []
        for word in new:
            if word in older:
                known[word] = older[word]
            elif not word or word[0] != " " and word[0].isspace():
                known[word] = None
            else:
                (first if word[0] == " " else inner).append(word)
        known.update(zip(first, self._encode([w[1:] for w in first])))
        plain = [w for w in inner if PLAIN.fullmatch(w)]
        if plain:
            pieces = "\0".join(PIECE.findall(" " + " ".join(plain))).encode().decode("latin-1").translate(self._letters)
            self._tell_apart(plain, self._merges.encode_batch_fast([pieces.split("\0")], is_pretokenized=True, add_special_tokens=False)[0].ids)
        if len(plain) < len(inner):
            rest = [w for w in inner if w not in known]
            self._tell_apart(rest, self._tokenizer.encode_batch_fast([" " + " ".join(rest)], add_special_tokens=False)[0].ids)

    def _tell_apart(self, words: list[str], ids: list[int]) -> None:
        """Remember each word's share of the ids of all ``words`` in a row."""
        found = np.array(ids, "<u4")
        at, data = [*(np.flatnonzero(self._starts_word[found]) * 4).tolist(), 4 * len(found)], found.tobytes()
        self._recent.update((word, data[a:b]) for word, a, b in zip(words, at[:-1], at[1:], strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as unsigned 32-bit integers (little-endian, as processors are)."""
        whole = {i for i, text in enumerate(texts) if any(token in text for token in self._added)}
        split = [[] if i in whole else text.split(" ") for i, text in enumerate(texts)]
        for words in split:
            if words:
                words[0] = " " + words[0]  # no other word holds a space: marks the start of a text
        if len(self._recent) > REMEMBERED_WORDS // 2:
            self._recent, self._older = {}, self._recent
        self._learn(set().union(*split).difference(self._recent))
        out = []
        for i, (text, words) in enumerate(zip(texts, split)):
            try:
                out.append(self._encode([text])[0] if i in whole else b"".join(map(self._recent.__getitem__, words)))
            except TypeError:
                out.extend(self._encode([text]))
        return out


_OPEN: dict[str, WordCachedTokenizer] = {}


def cached_tokenizer(path: str) -> WordCachedTokenizer:
    """One tokenizer per Python process and file."""
    if path not in _OPEN:
        release_memory()
        _OPEN[path] = WordCachedTokenizer(path)
    return _OPEN[path]


def encoded_batches(texts, path: str, end_id: int, rows: int = 512):
    """Ids of each text (null: empty) with ``end_id`` appended, as arrays,
    from lists of a few hundred texts at a time."""
    tokenizer, end = cached_tokenizer(path), np.array([end_id], "<u4").tobytes()
    for i in range(0, len(texts), rows):
        for ids in tokenizer.encode([t or "" for t in texts[i:i + rows]]):
            yield np.frombuffer(ids + end, "<u4")
