"""Exact tokenization that encodes each distinct piece of text once per worker.

A text is cut before runs of white space that start with a blank or a line break,
which no pre-tokenizer of the supported kinds joins to the characters before them.
Natural text repeats its words, so most pieces come from the cache.  A tokenizer or text for which such cuts are not known
to be safe is encoded whole.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

#: Marks that are no cuts: those within white space, and those before a full stop or comma that
#: does not follow a digit or a Latin letter.  Some other letters, such as the capital I with a
#: dot, turn into a letter and a mark, which joins the stop.
NO_CUT = re.compile("\0(?:(?<=[ \t\n\r\f\v]\0)|(?=[.,])(?<![0-9A-Za-zÀ-ÖØ-öø-ÿ]\0))")
#: Pieces that are one word to the tokenizer, which its merges alone can encode.
SINGLE_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: Other white space may form one run with ASCII white space across a cut.
OTHER_SPACE = re.compile("[\\x1c-\\x1f\\x85\\xa0\\u1680\\u2000-\\u200b\\u2028\\u2029\\u202f\\u205f\\u2060\\u3000\\ufeff]")
#: Pieces kept per worker; a full cache starts anew.
MAX_CACHED = 1_000_000
#: A tokenizer that encodes this text whole and in pieces alike cuts at white space.
PROBE = "It's  12 o'clock,\n\n\t (ÉTÉ) été end.Next <|endoftext|> a  \n b\r\nc 中文 !!  "


class PieceIds(dict):
    """Ids of each piece, found when it is first asked for."""

    def __init__(self, encode: Callable[[str], bytes], most: int):
        super().__init__()
        self._encode, self._most = encode, most

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self._most:
            self.clear()
        self[piece] = ids = self._encode(piece)
        return ids


class TextEncoder:
    """``tokenizers`` ids of whole texts, as little-endian unsigned 32-bit bytes."""

    def __init__(self, path: str, max_cached: int = MAX_CACHED):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._cache = PieceIds(self._encode_piece, max_cached)
        self._model, self._form = self.tokenizer.model, None
        self.cuts = True
        self.cuts = b"".join(self.encode_plain(self.pieces(PROBE))) == self.encode_plain([PROBE])[0]
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

        def letters(word: str) -> str:
            return word.replace(" ", "\u0120") if word.isascii() else byte_level.pre_tokenize_str(word)[0][0]

        probes = [" Hello", "hello", " THE", "a", " I", " Tokenization", " Été", "çà", " STRAßE"]
        plain = self.encode_plain(probes)
        forms = (letters, lambda p: letters(p.strip().lower()))  # words with their blank; lower-case words
        self._form = next((f for f in forms if [self._merge(f(p)) for p in probes] == plain), None)

    def _merge(self, word: str) -> bytes:
        """Ids of one word in the form that the tokenizer's model takes."""
        return array("I", [t.id for t in self._model.tokenize(word)]).tobytes()

    def _encode_piece(self, piece: str) -> bytes:
        if self._form and SINGLE_WORD.fullmatch(piece):
            return self._merge(self._form(piece))
        return array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()

    def encode_plain(self, texts: Sequence[str]) -> list[bytes]:
        """Each text encoded by the tokenizer itself."""
        found = self.tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def divides(self, text: str) -> bool:
        """Whether the text may be cut before its runs of ASCII white space."""
        return self.cuts and "\0" not in text and not OTHER_SPACE.search(text)

    def pieces(self, text: str) -> list[str]:
        """The text in pieces that encode independently of each other."""
        if not self.divides(text):
            return [text]
        for start in " \n.,":
            text = text.replace(start, "\0" + start)
        return NO_CUT.sub("", text).removeprefix("\0").split("\0")

    def join(self, pieces: Sequence[str]) -> bytes:
        """Ids of pieces that follow each other."""
        return b"".join(map(self._cache.__getitem__, pieces))

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Ids of each whole text."""
        cut = map(self.pieces, texts)
        return [self.join(p) if len(p) > 1 else self.encode_plain(p)[0] for p in cut]


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of this worker process for a tokenizer file; tasks share it."""
    return TextEncoder(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts (null: empty) of Arrow batches of (id, text), a few rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            yield part.column(0).to_pylist(), [t or "" for t in part.column(1).to_pylist()]


def id_lists(encoded: Sequence[bytes]) -> pa.ListArray:
    """Encoded texts as an Arrow array of int lists."""
    offsets = np.cumsum([0, *(len(e) // 4 for e in encoded)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), "<i4")))
