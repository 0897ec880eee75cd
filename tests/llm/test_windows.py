"""Documents laid end to end and cut into sequences."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest

from mealgrid.llm import windows
from mealgrid.llm.tokenizing import text_encoder, tokenizer_path

TEXTS = ["One two three.", "", None, "long words " * 4000, "x" * 3000, "same", "same", " \n"]


def test_no_token_is_lost_or_padded(documents):
    path = tokenizer_path("word_bpe_49k.json")
    rows = [(k, t) for k, t in enumerate(TEXTS)] + [(None, "no id"), (5, "same")]
    pieces = windows.cut_into_sequences(documents(*rows).repartition(3), path, 1, 256, keep_ids=True).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.ids_crc32 == zlib.crc32(p.ids) and len(p.ids) == 4 * p.length
        sequences[p.sequence_id].append(p)
        texts[p.doc_id].append(p)
    for found in sequences.values():
        found.sort(key=lambda p: p.offset)
        ends = np.cumsum([p.length for p in found]).tolist()
        assert [p.offset for p in found] == [0, *ends[:-1]]
        assert ends[-1].bit_count() == 1 and ends[-1] <= 256
    assert sum(sum(p.length for p in s) < 256 for s in sequences.values()) <= 8
    for doc_id, text in rows:
        ids = text_encoder(path).encode(text) + b"\1\0\0\0"
        found = sorted(texts[doc_id], key=lambda p: p.start)
        copies = [i for i, _ in rows].count(doc_id)
        assert sum(p.length for p in found) == copies * len(ids) // 4
        assert all(p.doc_tokens == len(ids) // 4 and p.ids == ids[4 * p.start:4 * (p.start + p.length)] for p in found)


def test_an_empty_table_gives_nothing(documents):
    assert windows.cut_into_sequences(documents(), tokenizer_path("word_bpe_49k.json")).count() == 0


@pytest.mark.parametrize("total", [0, 1, 7, 8, 15, 16, 1001])
def test_sequences_of_the_rest(total):
    starts = windows.sequence_starts_of_rest(total, 8)
    assert starts[-1] == total and starts[0] == total // 8 * 8
    assert all((b - a).bit_count() == 1 for a, b in zip(starts, starts[1:]))
