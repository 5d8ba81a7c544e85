"""Token ids of whole texts by a lower-casing BPE vocabulary with word ends."""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

_BLANK, _LETTER, _DIGIT, _OTHER = range(4)
#: Endings that the vocabulary's split pattern keeps apart after an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@lru_cache(maxsize=1)
def word_end_tokenizer(path: str) -> WordEndTokenizer:
    """The tokenizer of `path`, set up once for all tasks of a worker."""
    return WordEndTokenizer(path)


def _kinds() -> np.ndarray:
    """Per code point, what the split pattern takes it for."""
    kinds = np.full(0x110000, _OTHER, np.uint8)
    for code in range(0x110000):
        c = unicodedata.category(chr(code))[0]
        if c == "L" or c == "N":
            kinds[code] = _LETTER if c == "L" else _DIGIT
        elif chr(code).isspace() and not 0x1C <= code <= 0x1F:
            kinds[code] = _BLANK
    return kinds


class WordEndTokenizer:
    """Encodes many texts at once with a `tokenizers` file of this kind.

    The ids equal those of the file in `tokenizers` with its normal settings, several times
    as fast: letters are lower-cased and cut into words, digits and runs of other signs for
    a whole batch with numpy, and `tiktoken` merges them by the same vocabulary. For it, a
    byte is written as the character 256 + byte, or 512 + byte at the end of a piece.
    """

    #: Characters worked on together; longer texts are parted at white space.
    batch_chars = 1_000_000

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            content = json.load(f)
        vocabulary = content["model"]["vocab"]
        self._added = {t["content"]: t["id"] for t in content["added_tokens"]}
        self._markers = re.compile("(" + ("|".join(map(re.escape, self._added)) or "(?!)") + ")")
        # the file writes printable bytes as themselves and the others from 256 on
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        other = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
        ranks, self._ends = {}, np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        for token, number in vocabulary.items():
            ends = token.endswith("</w>")
            codes = [256 + byte_of.get(c, -1) for c in token.removesuffix("</w>")]
            if token.startswith("<|") or not codes or 255 in codes:
                continue
            codes[-1] += 256 * ends
            ranks["".join(map(chr, codes)).encode()] = number
            self._ends[number] = ends
        self._merges = tiktoken.Encoding(
            "word-ends", pat_str="[Ā-ǿ]*[Ȁ-˿]", mergeable_ranks=ranks, special_tokens={}
        )
        self._kinds = _kinds()

    def _ids(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a text, and for each line feed in it the number of ids before."""
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        kinds = self._kinds[codes]
        starts = np.append(True, kinds[1:] != kinds[:-1]) | (kinds == _DIGIT)
        marks = np.flatnonzero((codes == 39) & starts)
        for ending in _CONTRACTIONS:
            if not len(marks):
                break
            n = len(ending)
            at = marks[marks + n < len(codes)]
            fits = np.ones(len(at), dtype=bool)
            for k, c in enumerate(ending, 1):
                fits &= codes[at + k] == ord(c)
            at = at[fits]
            starts[at + 1] = False
            starts[at[at + n + 1 < len(codes)] + n + 1] = True
        word = kinds != _BLANK
        final = np.append(starts[1:], True)
        raw = np.frombuffer(text.encode(), np.uint8)
        if len(raw) > len(codes):
            width = 1 + (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000)
            ends = np.zeros(len(raw), dtype=bool)
            ends[np.cumsum(width) - 1] = final
            spelled, word_bytes = raw + np.uint16(256) + 256 * ends.astype(np.uint16), np.repeat(word, width)
        else:
            spelled, word_bytes = raw + np.uint16(256) + 256 * final.astype(np.uint16), word
        ids = self._merges.encode_to_numpy(spelled[word_bytes].astype("<u2").tobytes().decode("utf-16-le"))
        pieces = np.cumsum(final & word)[codes == 10]
        return ids, np.append(0, np.flatnonzero(self._ends[ids]) + 1)[pieces]

    def _parts(self, text: str) -> Iterator[str]:
        while len(text) > self.batch_chars:
            cut = max(text.rfind(" ", 0, self.batch_chars), text.rfind("\n", 0, self.batch_chars))
            if cut <= 0:
                break
            yield text[:cut]
            text = text[cut:]
        yield text

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text, in order, as unsigned 32-bit numbers.

        Markers such as `<|endoftext|>` have ids of their own and part the text around them.
        """
        parted = [self._markers.split(text) for text in texts]
        plain = self._plain([part for parts in parted for part in parts[::2]])
        for parts in parted:
            ids = [next(plain)]
            for marker in parts[1::2]:
                ids += [np.array([self._added[marker]], np.uint32), next(plain)]
            yield np.concatenate(ids) if len(ids) > 1 else ids[0]

    def _plain(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of texts without markers."""
        waiting: list[str] = []
        size = 0
        for text in texts:
            if waiting and size + len(text) > self.batch_chars:
                yield from self._together(waiting)
                waiting, size = [], 0
            if len(text) > self.batch_chars:
                yield np.concatenate([self._ids(part)[0] for part in self._parts(text)])
            else:
                waiting.append(text)
                size += len(text)
        yield from self._together(waiting)

    def _together(self, texts: list[str]) -> Iterator[np.ndarray]:
        if not texts:
            return
        ids, lines = self._ids("".join(t + "\n" for t in texts))
        at, line = 0, 0
        for text in texts:
            line += text.count("\n") + 1
            end = int(lines[line - 1])
            yield ids[at:end]
            at = end
