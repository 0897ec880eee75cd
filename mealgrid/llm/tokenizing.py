"""Token ids of whole texts with the ``tokenizers`` library, encoding each word once.

Running a tokenizer over every word of a corpus spends nearly all its time on words
that it has met before. The tokenizers used here never join characters across the gap
between a word and the white space after it, so a text's ids are the ids of its pieces
(white space and the word behind it) in a row. Where a tokenizer drops white space, the
pieces are the words alone. Nor do they join letters or digits with the punctuation
behind them, so a new piece is often a known word with a comma. A worker encodes each
distinct piece once and keeps the result, up to ``MEMO_PIECES`` pieces.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

MEMO_PIECES = 900_000
#: Longer pieces (encoded data, texts without spaces) are encoded but not kept.
MEMO_CHARS = 48
#: Characters whose pieces are held as Python strings at a time.
BLOCK_CHARS = 500_000
#: New pieces that go to the tokenizer in one text.
JOINED_PIECES = 200

_PIECE = re.compile(r"\s*\S+|\s+")
_GAP = re.compile(r"\S(?=\s)")
#: Punctuation that is cut from the end of a new piece.
_MARKS = ".,;:!?"
#: White space to Python, but not to the tokenizers: texts with these aren't cut.
_UNSURE = re.compile("[\x1c-\x1f]")
#: All other white space.
_WHITE = [c for c in map(chr, range(0x3001)) if c.isspace() and not _UNSURE.match(c)]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _blocks(text: str) -> Iterator[str]:
    """The text in parts of about ``BLOCK_CHARS``, cut where a word ends."""
    start = 0
    while len(text) - start > BLOCK_CHARS and (gap := _GAP.search(text, start + BLOCK_CHARS)):
        yield text[start:gap.end()]
        start = gap.end()
    yield text[start:]


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as the tokenizer alone would."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._memo: dict[str, bytes] = {}
        # A text is taken apart at such tokens before anything else happens to it, so
        # pieces between them are encoded as if each were alone.
        self._separator = next(
            ((number, token.content) for number, token in self._tokenizer.get_added_tokens_decoder().items()
             if not (token.lstrip or token.rstrip or token.single_word or token.normalized)), None)

        alone = b"".join(self._ids(["a", "b"]))
        drops_gaps = all(ids == alone for ids in self._ids([f"{c}a{c}{c}b{c}" for c in _WHITE]))
        self._pieces_of = str.split if drops_gaps else _PIECE.findall
        rules = self._tokenizer.normalizer
        self._lowers = rules is not None and rules.normalize_str(string.ascii_uppercase) == string.ascii_lowercase

    @property
    def vocabulary_size(self) -> int:
        return self._tokenizer.get_vocab_size()

    def _ids(self, texts: list[str]) -> Iterator[bytes]:
        for found in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield array("I", found.ids).tobytes()

    def _ids_of_pieces(self, pieces: list[str]) -> Iterator[bytes]:
        for at in range(0, len(pieces), JOINED_PIECES):
            part = pieces[at:at + JOINED_PIECES]
            if self._separator:
                number, token = self._separator
                ids = next(self._ids([token.join(part)]))
                cuts = (4 * np.flatnonzero(np.frombuffer(ids, np.uint32) == number)).tolist()
                if len(cuts) == len(part) - 1:  # else a piece holds the token itself
                    yield from map(ids.__getitem__, map(slice, [0, *(c + 4 for c in cuts)], [*cuts, len(ids)]))
                    continue
            yield from self._ids(part)

    def _parts(self, piece: str) -> tuple[str, str]:
        """The word of a piece, in lower case if that has the same ids, and the marks behind it."""
        word = piece.rstrip(_MARKS)
        if not word[-1:].isalnum():
            return piece, ""
        return word.lower() if self._lowers and word.isascii() else word, piece[len(word):]

    def _learn(self, new: set[str]) -> None:
        """Put the ids of new pieces into the memory."""
        memo, parts = self._memo, list(map(self._parts, new))
        unknown = list({part for both in parts for part in both}.difference(memo))
        memo.update(zip(unknown, self._ids_of_pieces(unknown), strict=True))
        for piece, (word, marks) in zip(new, parts, strict=True):
            memo[piece] = memo[word] + memo[marks] if marks else memo[word]
        for piece in unknown:
            if len(piece) > MEMO_CHARS and piece not in new:
                del memo[piece]

    def _encode_blocks(self, blocks: list[str]) -> list[bytes]:
        memo, pieces = self._memo, list(map(self._pieces_of, blocks))
        found = [list(map(memo.get, p)) for p in pieces]
        gaps = [[at for at, ids in enumerate(f) if ids is None] for f in found]
        new = {p[at] for p, missing in zip(pieces, gaps, strict=True) for at in missing}
        self._learn(new)
        for p, f, missing in zip(pieces, found, gaps, strict=True):
            for at in missing:
                f[at] = memo[p[at]]
        encoded = list(map(b"".join, found))
        for piece in new:
            if len(piece) > MEMO_CHARS:
                del memo[piece]
        if len(memo) > MEMO_PIECES:  # frequent words were met first: keep those
            for piece in list(memo)[MEMO_PIECES // 2:]:
                del memo[piece]
        return encoded

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Each text's ids as bytes; null counts as the empty text.

        Texts are encoded together up to ``BLOCK_CHARS``, so their new words reach the
        tokenizer in few calls.
        """
        waiting: list[str] = []
        chars = 0
        for text in texts:
            text = text or ""
            if chars + len(text) > BLOCK_CHARS or _UNSURE.search(text):
                yield from self._encode_blocks(waiting)
                waiting, chars = [], 0
            if _UNSURE.search(text):
                yield from self._ids([text])
            elif len(text) > BLOCK_CHARS:
                yield b"".join([self._encode_blocks([block])[0] for block in _blocks(text)])
            else:
                waiting.append(text)
                chars += len(text)
        yield from self._encode_blocks(waiting)

    def encode(self, text: str | None) -> bytes:
        return next(self.encode_all([text]))


@lru_cache(maxsize=4)
def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file; kept between tasks."""
    return TextEncoder(path)
