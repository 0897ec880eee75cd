"""Token ids, token files and packed sequences."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest

from mealgrid.llm import packing, token_files
from mealgrid.llm.tokenizing import TextEncoder, text_encoder, tokenizer_path

ODD_TEXTS = ["a\t\n b", "x   y", "  a  b \n\n c \r\n", "́ ́a e ́", "\x1c a\x1d b", "don't <|endoftext|>",
             "日本語 テキスト　です", "ΑΣ ΑΣ. Σ", "a  b\x85 c", "İI. é, (a.) 'S, it's. 1,5 ².", " ", "\n", "😀 😀😀", "", "word " * 3000, "x" * 5000]
ROWS = [(k, t) for k, t in enumerate(ODD_TEXTS)] + [(3, ODD_TEXTS[3]), (None, "no id"), (99, None)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_whole_text(name):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_path(name))
    encoder = text_encoder(tokenizer_path(name))
    for text in [*ODD_TEXTS, *ODD_TEXTS]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_known_words_are_not_encoded_again(monkeypatch):
    encoder, asked = TextEncoder(tokenizer_path("word_bpe_49k.json")), []
    encode = encoder._ids_of_pieces
    monkeypatch.setattr(encoder, "_ids_of_pieces", lambda pieces: asked.extend(pieces) or encode(pieces))
    encoder.encode("apple pie")
    encoder.encode("Apple, pie!\nPIE\tapple?! apple,")
    assert sorted(filter(None, asked)) == ["!", ",", "?!", "apple", "pie"]


@pytest.mark.parametrize("size", [1, 5, 5000, 300_000])
def test_blocks_are_decoded_as_they_were(size, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 1 << 16)
    ids = (np.random.default_rng(size).zipf(1.3, size) % 50_000).astype("<u4")
    data = token_files.encode_file(ids, [7, None], [size - 1, 1])
    file = token_files.TokenFile(data)
    assert (file.ids() == ids).all() and file.doc_ids == [7, None]
    last = len(file.checkpoints) - 1
    assert (file.block(last) == ids[last << 16:]).all()
    damaged = bytearray(data)
    damaged[-1] ^= 1
    with pytest.raises(ValueError):
        token_files.TokenFile(bytes(damaged)).ids()


def test_token_files_keep_every_document_in_order(documents):
    path = tokenizer_path("byte_bpe_50k.json")
    files = token_files.write_token_files(documents(*ROWS), path, 2)
    found = sorted(token_files.read_documents(files, keep_ids=True).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((i for i, _ in ROWS), key=lambda i: (i is not None, i or 0))
    texts, start = dict(ROWS), 0
    for r in found:
        ids = text_encoder(path).encode(texts[r.doc_id]) + b"\2\0\0\0"
        assert (r.start, r.n_tokens, bytes(r.ids), r.ids_crc32) == (start, len(ids) // 4, ids, zlib.crc32(ids))
        start += r.n_tokens
    assert token_files.read_documents(token_files.write_token_files(documents(), path, 2)).count() == 0


def test_sequences_have_no_gaps_and_lose_nothing(documents):
    path = tokenizer_path("word_bpe_49k.json")
    placed = packing.pack_documents(documents(*ROWS), path, capacity=512, keep_ids=True).collect()
    sequences = defaultdict(list)
    for r in placed:
        sequences[r.sequence_id].append(r)
    for pieces in sequences.values():
        end = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 512
    expected = sorted(text_encoder(path).encode(t) + bytes(4) for _, t in ROWS if _ != 3)
    whole = defaultdict(bytes)
    for r in sorted(placed, key=lambda r: r.piece):
        if r.doc_id != 3:
            whole[r.doc_id] += bytes(r.ids)
    assert sorted(whole.values()) == expected
    assert packing.pack_documents(documents(), path).count() == 0


def _first_fit(counts: dict[int, int], capacity: int) -> int:
    gaps: list[int] = []
    for length in sorted((k for k, n in counts.items() for _ in range(n)), reverse=True):
        at = next((i for i, gap in enumerate(gaps) if gap >= length), None)
        if at is None:
            gaps.append(capacity - length)
        else:
            gaps[at] -= length
    return len(gaps)


def test_plan_needs_no_more_sequences_than_first_fit():
    random = np.random.default_rng(1)
    for _ in range(30):
        counts = {int(n): int(random.integers(1, 50)) for n in random.integers(1, 101, 30)}
        runs, total = packing.plan_sequences(counts, 100)
        used, placed = defaultdict(int), defaultdict(int)
        for r in runs:
            later = [x.first_rank for x in runs if x.length == r.length and x.first_rank > r.first_rank]
            for nth in range(min(later, default=counts[r.length]) - r.first_rank):
                used[r.sequence + nth // r.each] += r.length
                placed[r.length] += 1
        assert placed == counts and max(used.values()) <= 100 and len(used) == total
        assert total <= 1.01 * _first_fit(counts, 100) + 1
