"""Byte-level BPE vocabularies: pieces of a text, merges and the bytes of a token.

A vocabulary is passed around as the JSON text of its file, so executors need
no copy of the file.  Texts are cut before blanks first; such a cut always
falls between two tokens, and what was computed for one piece is kept for its
next occurrence.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator

from tokenizers.pre_tokenizers import ByteLevel

# A blank after a blank: the plain cuts before every blank would fall inside a token.
_BLANK_RUN = re.compile(r"\s[ \n]|\0")
_CUT = re.compile(r"(?<=\S)(?=[ \n])")

_MARKS = ".,;:!?"
_LETTERS_END = "\u0500"  # every Unicode version has the same letters below

KEPT_PIECES = 500_000  # pieces a worker keeps results for before it starts afresh


def load_vocabulary(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file in ``folder`` (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def pieces(text: str) -> list[str]:
    """Cut ``text`` before blanks that follow a non-blank; the pieces join to ``text``."""
    if _BLANK_RUN.search(text):
        return _CUT.split(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable, else the next free one from 256."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


_BYTE_LETTERS = dict(enumerate(byte_letters()))


class Vocabulary:
    """Tokens, merge ranks and special strings of one byte-level BPE file."""

    def __init__(self, json_text: str):
        spec = json.loads(json_text)
        model, added = spec["model"], spec["added_tokens"]
        if model["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
            raise ValueError("a byte-level BPE vocabulary without normalizer is needed")
        if spec["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("vocabularies that put a blank before a text are not supported")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("added tokens that take in blanks or need whole words are not supported")
        self.ids: dict[str, int] = model["vocab"]
        merges = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {tuple(m): rank for rank, m in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in added}
        self._special = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        split = spec["pre_tokenizer"]
        self._splitter = ByteLevel(add_prefix_space=False, use_regex=split.get("use_regex", True))

    def plain_and_special(self, text: str) -> Iterator[tuple[str, bool]]:
        """``text`` in parts, with whether a part is a special string."""
        at = 0
        for m in self._special.finditer(text):
            yield text[at : m.start()], False
            yield m[0], True
            at = m.end()
        yield text[at:], False

    def pre_tokens(self, piece: str) -> list[str]:
        """The pre-tokens of a piece, one letter per byte."""
        word = piece.rstrip(_MARKS)
        if word[1:].isalpha() and (word[0] == " " or word[0].isalpha()) and max(word) < _LETTERS_END:
            # A plain word is one pre-token, and so are the marks after it.
            letters = word.encode().decode("latin-1").translate(_BYTE_LETTERS)
            return [letters, piece[len(word) :]] if len(word) < len(piece) else [letters]
        return [p for p, _ in self._splitter.pre_tokenize_str(piece)]

    def merged(self, word: str) -> list[str]:
        """Tokens of ``word`` by applying merges in the order of their rank, leftmost first."""
        parts: list[str | None] = list(word)
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        ranks = self.ranks
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(word, word[1:])) if (r := ranks.get((a, b))) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j >= len(parts) or parts[j] != b:
                continue  # one side was merged meanwhile
            parts[i], parts[j] = a + b, None
            after[i] = k = after[j]
            if k < len(parts):
                before[k] = i
                if (r := ranks.get((a + b, parts[k]))) is not None:
                    heapq.heappush(heap, (r, i, a + b, parts[k]))
            if (h := before[i]) >= 0 and (r := ranks.get((parts[h], a + b))) is not None:
                heapq.heappush(heap, (r, h, parts[h], a + b))
        return [p for p in parts if p is not None]

    def token_bytes(self) -> dict[int, bytes]:
        """The bytes that each id decodes to."""
        byte = {letter: b for b, letter in enumerate(byte_letters())}
        table = {i: bytes(map(byte.__getitem__, t)) for t, i in self.ids.items()}
        return table | {i: t.encode() for t, i in self.special.items()}
