"""Token ids of many texts with a public vocabulary file of the tokenizers library.

Byte-level vocabularies of the GPT-2 kind start a new token at every space or line feed that
follows other text. Texts repeat their words, so each worker encodes a word once and then looks
its ids up. Texts with other white space, or with white space next to white space, are encoded whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np

VOCABULARY = "byte_bpe_50k.json"
END = np.array([0], "<u4").tobytes()

_PIECES = re.compile(r" ?[^ \n]+|\n")
#: Marks a word without a space before it. All others have one, which need not be kept.
_BARE = "\0"
#: Latin and Cyrillic letters are a token sequence of their own, and so are the ASCII marks between them and the next space.
_PLAIN = re.compile(r"(\0?[A-Za-zÀ-ÖØ-öø-ȳЀ-ҁ]+)([!-/:-@\[-`{-~]*)")
#: Byte-level vocabularies write visible Latin-1 characters as they are, and the other bytes as characters from 256 on.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_LEVEL = {byte: 256 + k for k, byte in enumerate(b for b in range(256) if b not in _VISIBLE)}
_ODD_SPACE = ("  ", "\n\n", " \n", "\n ", *(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"))
_REMEMBERED = 200_000  # words after which a worker forgets those it has not met since the last time; about 50 MB


def vocabulary_file(folder: str | None = None) -> str:
    """The vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def split_words(text: str) -> list[str]:
    """Parts that can be encoded one by one: words with a space before them, and line feeds. A text with other white space is one part."""
    return [text] if text.endswith(" ") or any(s in text for s in _ODD_SPACE) else _PIECES.findall(text)


class _Words(dict):
    """The ids of each word, found when they are first asked for."""

    def __init__(self, find: Callable[[str], bytes], known: dict[str, bytes]):
        super().__init__(known)
        self._find = find

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self._find(word)
        return ids


class Encoder:
    """ids as little-endian unsigned 32-bit integers, one bytes object per text.

    A special token's name inside a text becomes that token, as the library has it, or is encoded like any other text if
    ``names_are_text``.
    """

    def __init__(self, file: str, names_are_text: bool = False):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker per core
        self._tokenizer = Tokenizer.from_file(file)
        self._tokenizer.encode_special_tokens = names_are_text
        self._bytes = [i.to_bytes(4, "little") for i in range(self._tokenizer.get_vocab_size())]
        self._merges = self._tokenizer.model.tokenize
        self._known = {"\n": self._encode(["\n"])[0], _BARE: b""}
        self._seen, self._older = _Words(self._encode_word, self._known), {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        ids = [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        flat = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
        ends = np.cumsum([4 * len(x) for x in ids]).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def _encode_word(self, word: str) -> bytes:
        if (ids := self._older.get(word)) is not None:
            return ids
        if plain := _PLAIN.fullmatch(word):
            letters, marks = plain.groups()
            return self._seen[letters] + self._seen[_BARE + marks] if marks else self._merge(letters)
        return self._encode([word[1:] if word[0] == _BARE else " " + word])[0]

    def _merge(self, letters: str) -> bytes:
        """Letters go straight to the merges, which takes half the time."""
        space, text = ("", letters[1:]) if letters[0] == _BARE else ("Ġ", letters)
        if not text.isascii():
            text = text.encode().decode("latin-1").translate(_LEVEL)
        ids = self._bytes
        return b"".join([ids[t.id] for t in self._merges(space + text)])

    def encode(self, texts: list[str]) -> list[bytes]:
        whole = {t for t in texts if t.endswith(" ") or _BARE in t or any(s in t for s in _ODD_SPACE)}
        rest = dict(zip(whole, self._encode([*whole])))
        if len(self._seen) > _REMEMBERED:
            self._older, self._seen = dict(self._seen), _Words(self._encode_word, self._known)
        ids = self._seen.__getitem__
        return [
            rest[t] if t in rest else b"".join(map(ids, (_BARE + t.replace("\n", f" \n {_BARE}")).split(" "))) for t in texts
        ]


def byte_values(file: str) -> list[bytes]:
    """The bytes that each id stands for; a special token's are its name's."""
    from tokenizers import Tokenizer

    known, byte = Tokenizer.from_file(file), {chr(byte): byte for byte in _VISIBLE} | {chr(level): byte for byte, level in _LEVEL.items()}
    special = known.get_added_tokens_decoder()
    tokens = [known.id_to_token(k) for k in range(known.get_vocab_size())]
    return [t.encode() if k in special else bytes(byte[c] for c in t) for k, t in enumerate(tokens)]


def id_type(file: str) -> str:
    """The narrowest type that holds the vocabulary's ids."""
    from tokenizers import Tokenizer

    return "<u2" if Tokenizer.from_file(file).get_vocab_size() <= 1 << 16 else "<u4"


@lru_cache(maxsize=2)
def encoder(file: str, names_are_text: bool = False) -> Encoder:
    """One encoder per worker process, kept from task to task."""
    return Encoder(file, names_are_text)
