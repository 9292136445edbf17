"""Token ids, counts, files and packed sequences against the tokenizer library itself."""

from __future__ import annotations

import random
import zlib
from array import array

import numpy as np
import pytest

from riskweave.llm.packing import pack, pack_documents
from riskweave.llm.token_counts import spliced_count, token_counts
from riskweave.llm.token_files import Coder, read_token_files, scaled_frequencies, token_file_index, write_token_files
from riskweave.llm.tokens import tokenizer_path, word_tokenizer
from riskweave.session import work_folder

BYTES, WORDS = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("word_bpe_49k.json")
PIECES = [*"aAzZ  \n\t\r'sStmd09_-.,!?#éÉßİſ’— \x1c²½́中\u0085<|>\x0b😀ǅª", "<|endoftext|>", "'ll", " the", "  "]
# Made up for the test: nulls, empty and long texts, repeated rows and an extra column that clashes with results.
ROWS = [(5, "One two.  Three"), (1, None), (2, ""), (3, "ab cd " * 9000), (3, "again"), (9, "One two.  Three"), (None, "x")]


def library(path):
    return word_tokenizer(open(path, encoding="utf-8").read()).library


def documents(spark, rows=ROWS):
    return spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_tokens int")


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_kept_words_give_the_library_ids(path):
    draw, words = random.Random(1), word_tokenizer(open(path, encoding="utf-8").read())
    for _ in range(5000):
        text = "".join(draw.choices(PIECES, k=draw.randint(0, 14)))
        assert words.encode(text) == array("I", words.library.encode(text, add_special_tokens=False).ids).tobytes(), text


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_spliced_counts_equal_whole_counts(path):
    draw, whole = random.Random(2), lambda text: library(path).encode(text, add_special_tokens=False)
    for size in (50, 400, 3000):
        for pieces in (PIECES, [*"ab", " "], ["a"], [" ", "\n"], ["word ", "words, ", "\n\n"]):
            text = "".join(draw.choices(pieces, k=size))
            assert spliced_count(whole, text, chunk=60, overlap=10) == len(whole(text).ids), text


def test_token_counts(spark):
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts(documents(spark), WORDS).collect())
    sizes = [(i or 0, t or "") for i, t in ROWS]
    counts = [(i, len(t), len(library(WORDS).encode(t, add_special_tokens=False).ids)) for i, t in sizes]
    assert got == sorted((*c, c[2] > 2048) for c in counts)


def test_coder_restores_every_stretch_and_sees_damage():
    draw = np.random.default_rng(3)
    for n in (0, 1, 255, 5000, 300_000):
        ids = draw.zipf(1.3, n).astype(np.uint32) % 700
        coder = Coder(scaled_frequencies(np.bincount(ids, minlength=701)))
        block = coder.encode(ids) | {"n_tokens": n}
        assert (coder.decode(block) == ids).all()
        parts = [coder.decode(block, k) for k in range(len(block["positions"]))]
        assert (np.concatenate([*parts, ids[:0]]) == ids).all()
    payload = bytearray(block["payload"])
    payload[1000] ^= 1
    with pytest.raises(ValueError):
        coder.decode(block | {"payload": bytes(payload)})


def test_token_files_round_trip(spark):
    path = work_folder(spark, "files")
    write_token_files(documents(spark), path, BYTES, end_id=0)
    ids = [[*library(BYTES).encode(t or "", add_special_tokens=False).ids, 0] for _, t in ROWS]
    assert sorted(map(str, (r.ids for r in read_token_files(spark, path).collect()))) == sorted(map(str, ids))
    index = token_file_index(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in index] == [None, 1, 2, 3, 3, 5, 9]
    assert [r.start for r in index] == list(np.cumsum([0, *(r.n_tokens for r in index)])[:-1])
    assert {r.ids_crc32 for r in index} == {zlib.crc32(np.array(x, "<u4")) for x in ids}


def test_empty_tables(spark):
    none, path = documents(spark, []), work_folder(spark, "files")
    write_token_files(none, path, BYTES)
    assert not token_file_index(spark, path).collect() and not read_token_files(spark, path).collect()
    assert not token_counts(none, WORDS).collect() and not pack_documents(none, BYTES).collect()


def test_packing_is_tight_and_gapless():
    lengths = np.random.default_rng(4).integers(1, 101, 5000)
    sequence, offset = pack(lengths, 100)
    filled = np.bincount(sequence, lengths)
    assert filled.max() <= 100 and len(filled) <= 1.01 * lengths.sum() / 100 + 1
    for s in range(0, len(filled), 50):
        own = np.argsort(offset + 1000 * (sequence != s))[: (sequence == s).sum()]
        assert list(offset[own]) == list(np.cumsum([0, *lengths[own]])[:-1])


def test_packed_documents_hold_every_id(spark):
    rows = pack_documents(documents(spark), BYTES, capacity=64).collect()
    assert sum(r.length for r in rows) == sum(len(library(BYTES).encode(t or "", add_special_tokens=False).ids) + 1 for _, t in ROWS)
    used = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 64
