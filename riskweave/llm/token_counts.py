"""Exact token counts, with bounded memory on very long documents.

Encoding a text takes many times its size in memory. A long document is
therefore encoded in overlapping chunks. Two neighbouring encodings are joined
at a token boundary that both of them have and that no context can move; if the
overlap holds none, it is widened, up to the rest of the document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.storage import read_documents
from riskweave.llm.tokens import shared_definition, tokenizer_path, word_tokenizer

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 512
AGREEING_TOKENS = 4


def common_boundary(text: str, left, left_at: int, right, right_at: int) -> tuple[int, int] | None:
    """A stable boundary of two encodings that start at `left_at` and `right_at` of the text.

    Returns its position and the number of tokens of `left` before it. The boundary is a token start in
    both encodings, between two words: the cut into words starts afresh there whatever comes before. The tokens
    that follow must agree as well.
    """
    places = {right_at + start: i for i, (start, _) in enumerate(right.offsets)}
    end = right_at
    for i, (start, stop) in enumerate(left.offsets):
        p, before = left_at + start, end
        end = left_at + stop
        j = places.get(p)
        if j is None or p <= right_at or p == left_at:
            continue
        opens = text[p] == " " and text[p - 1].isalnum()
        follows = text[p - 1] in " \n" and before < p and text[p].isalnum()
        agree = left.ids[i : i + AGREEING_TOKENS]
        if (opens or follows) and len(agree) == AGREEING_TOKENS and agree == right.ids[j : j + AGREEING_TOKENS]:
            return p, i
    return None


def spliced_count(encode: Callable, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of a whole text, encoded in overlapping chunks."""
    start, total = 0, 0
    while True:
        stop, width, found = start + chunk, overlap, None
        while stop < len(text) and not found:
            probe = max(start, stop - width)
            found = common_boundary(text, encode(text[start:stop]), start, encode(text[probe : stop + width]), probe)
            if not found:
                width *= 2
                stop += width
        if not found:
            return total + len(encode(text[start:]).ids)
        start, total = found[0], total + found[1]


def token_counts(documents: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """Count the tokens of every whole text (null: empty) as the tokenizer file's library gives them.

    Takes doc_id and text; returns doc_id, n_bytes (UTF-8), n_tokens and over_limit (n_tokens > `limit`), one row for
    each row. No begin, end or other special tokens are added; special strings inside texts count as the library
    reads them.
    """
    definition = shared_definition(documents.sparkSession, tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(definition.value)

        def whole(text: str):
            return words.library.encode(text, add_special_tokens=False)

        for batch in batches:
            tokens = []
            for value in batch.column("text"):
                text = value.as_py() or ""
                tokens.append(spliced_count(whole, text) if len(text) > CHUNK_CHARS else len(words.encode(text)) // 4)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    counted = documents.select("doc_id", "text", n_bytes).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with those that exceed a context of 2,048 tokens marked."""
    return token_counts(read_documents(spark, folder), tokenizer_path("word_bpe_49k.json"))
