"""Tokens of two tokenizers aligned on the same texts, against a plain version that looks at one byte after another."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from riskweave.llm.alignment import Sparse, WordAligner, align_tokenizers, product
from riskweave.llm.tokens import byte_characters, tokenizer_path

BYTE_LEVEL, PIECES = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
FIELDS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


@pytest.fixture(scope="module")
def libraries():
    left = Tokenizer.from_file(BYTE_LEVEL)
    left.encode_special_tokens = True
    return left, SentencePieceProcessor(model_file=PIECES)


def plain_groups(libraries, text):
    left, right = libraries
    if not text:
        return []
    byte_of = {c: b for b, c in byte_characters().items()}
    a_ids = left.encode(" " + text, add_special_tokens=False).ids
    a = [(i, bytes(byte_of[c] for c in left.id_to_token(i))) for i in a_ids]
    b = []
    for i in right.encode(text):
        piece = right.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if right.is_byte(i) else piece.replace("▁", " ").encode()))
    whole = (" " + text).encode()
    if any(b"".join(data for _, data in tokens) != whole for tokens in (a, b)):
        return []
    ends = []
    for tokens in (a, b):
        at, found = 0, {}
        for i, data in tokens:
            at += len(data)
            found[at] = i
        ends.append(found)
    out, group = [], ([], [])
    for at in range(1, len(whole) + 1):
        for side in (0, 1):
            if at in ends[side]:
                group[side].append(ends[side][at])
        if at in ends[0] and at in ends[1]:
            out.append(group)
            group = ([], [])
    return out


def expected(libraries, rows):
    grouped = [(doc_id, plain_groups(libraries, text)) for doc_id, text in rows]
    links = [[(a, b) for left, right in groups for a in left for b in right] for _, groups in grouped]
    count = Counter(pair for own in links for pair in set(own))
    highest = defaultdict(int)
    for (a, _), n in count.items():
        highest[a] = max(highest[a], n)
    for (doc_id, groups), own in zip(grouped, links):
        spelled = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        digest = hashlib.sha256(spelled.encode()).hexdigest() if groups else ""
        best = sum(count[pair] == highest[pair[0]] for pair in own)
        n_a, n_b = (sum(len(group[side]) for group in groups) for side in (0, 1))
        yield doc_id, n_a, n_b, len(groups), len(own), best, sum(count[pair] for pair in own), digest


def test_alignment(spark, libraries):
    """Made up for the test: odd white space, special tokens in texts, marks that one tokenizer loses, repeated rows."""
    draw = random.Random(3)
    parts = [" ", "  ", "\n", "\n\n", "\t", "\r\n", "\xa0", "　", "\x1c", "\x85", "\x00", "a", "don't", "Über", "naïve", "12.5", "🙂", "漢字", "</s>"]
    parts += ["<|endoftext|>", "<0x41>", "thanedble", "étion", ");", "{", "the", "é", "​", "_", "ﬁ"]
    rows = [(0, None), (1, ""), (2, " "), (3, "\n"), (4, "a▁b"), (5, "the cat sat. " * 3000), (None, "the cat"), (6, "a "), (6, "a ")]
    rows += [(i, "".join(draw.choice(parts) for _ in range(draw.randint(1, 30)))) for i in range(10, 1500)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_a int").repartition(5)
    got = Counter(tuple(r[f] for f in FIELDS) for r in align_tokenizers(docs, BYTE_LEVEL, PIECES).collect())
    assert got == Counter(expected(libraries, rows))


def test_no_documents(spark):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), BYTE_LEVEL, PIECES).count() == 0


def test_words_align_like_whole_texts():
    with open(BYTE_LEVEL, encoding="utf-8") as definition, open(PIECES, "rb") as model:
        aligner = WordAligner(definition.read(), model.read())
    text = "One line.\nAnother  one,\twith don't and 1,000 things\n\n end "
    assert "".join(aligner.words(text)) == " " + text and len(aligner.words(text)) > 8
    first = list(aligner.documents([text]))[0]
    aligner.border = None
    assert list(aligner.documents([text]))[0][4] == first[4] != ""


def test_row_products():
    draw = np.random.default_rng(4)
    for rows, middle, columns in [(5, 7, 6), (1, 1, 1), (30, 20, 10), (4, 3, 2)]:
        left, right = draw.integers(0, 3, (rows, middle)), draw.integers(0, 3, (middle, columns))

        def sparse(dense):
            at = np.nonzero(dense)
            return Sparse(np.searchsorted(at[0], np.arange(len(dense) + 1)), at[1], dense[at])

        out = product(sparse(left), sparse(right))
        dense = np.zeros((rows, columns), int)
        dense[out.rows, out.columns] = out.values
        assert (dense == left @ right).all() and len(out.values) == np.count_nonzero(dense)
