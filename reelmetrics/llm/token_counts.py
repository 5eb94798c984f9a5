"""Token counts of whole texts."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics import tables
from reelmetrics.llm.common import id_and_text, map_batches
from reelmetrics.llm.encoding import SAFE_CUT, kind_of, read_definition

PIECE_CHARS = 1 << 16
BATCH_CHARS = 1 << 20


class TokenCounter:
    """Counts the tokens of texts with the library's batch calls."""

    def __init__(self, definition: str, piece: int = PIECE_CHARS):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already has a task for each core
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._piece = piece if kind_of(json.loads(definition)) else None

    def pieces(self, text: str) -> Iterator[str]:
        """A long text in pieces that give the same tokens as the whole. Each ends before a single
        space between two words. Under tokenizers that may join words over it, texts stay whole."""
        at = 0
        while self._piece and len(text) - at > self._piece:
            cut = SAFE_CUT.search(text, at + self._piece)
            if cut is None:
                break
            yield text[at:cut.start()]
            at = cut.start()
        yield text[at:]

    def counts(self, texts: list[str]) -> list[int]:
        """Tokens of each text. Batches hold pieces of about BATCH_CHARS together."""
        totals = [0] * len(texts)
        batch, owners, size = [], [], 0

        def count() -> None:
            for owner, found in zip(owners, self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)):
                totals[owner] += len(found)

        for owner, text in enumerate(texts):
            for piece in self.pieces(text):
                batch.append(piece)
                owners.append(owner)
                size += len(piece)
                if size >= BATCH_CHARS:
                    count()
                    batch, owners, size = [], [], 0
        count()
        return totals


@lru_cache(maxsize=1)
def counter(definition: str) -> TokenCounter:
    """One counter per worker process."""
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row under the tokenizer file `tokenizer`.

    Only lengths leave the Python workers. Batches hold about the same number of bytes, and long
    texts are cut where that changes no token, so memory follows the batch, not the text. Null and
    empty texts have 0 bytes and 0 tokens; rows with a null id or repeated rows are counted each.
    """
    definition = read_definition(tokenizer)

    def count(batch: pa.RecordBatch) -> dict:
        texts = batch.column("text")
        return {"doc_id": batch.column("doc_id"), "n_bytes": pc.binary_length(texts),
                "n_tokens": counter(definition).counts(texts.to_pylist())}

    docs = id_and_text(docs, id_col, text_col)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs, f"doc_id {kind}, n_bytes bigint, n_tokens bigint", count)


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizer: str | None = None,
                          limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of `limit` tokens."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = count_tokens(tables.load(spark, sf_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
