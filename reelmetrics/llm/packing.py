"""Pack tokenized documents into training sequences of fixed length."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics import tables
from reelmetrics.llm.common import id_and_text, map_batches, stored
from reelmetrics.llm.encoding import encoder, read_definition

GROUP_PIECES = 20_000


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each piece: pieces by falling length go to the first bin with room.

    A tournament tree over the bins holds in each node the largest room below it, so the first
    fitting bin is found by one walk from the root.
    """
    order = np.argsort(-lengths, kind="stable")
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    room = [capacity] * (2 * leaves)
    bins = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    for i, need in zip(order.tolist(), lengths[order].tolist()):
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            best = max(room[2 * node], room[2 * node + 1])
            if room[node] == best:
                break
            room[node] = best
    return bins, offsets


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Every document's ids with `end_id` after them, cut into pieces of at most `capacity`."""
    definition = read_definition(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batch: pa.RecordBatch) -> dict:
        out = {"row": [], "start": [], "length": [], "ids_crc32": [], "doc_tokens": []}
        for row, ids in enumerate(encoder(definition).ids(batch.column("text").to_pylist())):
            ids += end
            for at in range(0, len(ids), 4 * capacity):
                piece = ids[at:at + 4 * capacity]
                for name, value in zip(out, (row, at // 4, len(piece) // 4, zlib.crc32(piece),
                                             len(ids) // 4)):
                    out[name].append(value)
        return {"doc_id": batch.column("doc_id").take(pa.array(out.pop("row"), pa.int64())),
                **out}

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs, f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, "
                             "doc_tokens bigint", cut)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text", seed: int = 17,
                   group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place every token of every document into sequences of at most `capacity` tokens.

    Documents are tokenized once and cut into pieces; the pieces, without their tokens, are
    dealt at random to groups of about `group_pieces`, and first-fit decreasing packs each group
    by itself. The result has one row per piece: doc_id, start (tokens of the document before
    it), length, ids_crc32, doc_tokens, sequence_id and offset in the sequence. A null or empty
    text is one piece holding only the end token. Repeated rows are packed each.
    """
    pieces = stored(token_pieces(id_and_text(docs, id_col, text_col), tokenizer, capacity,
                                 end_id).withColumn("piece", F.monotonically_increasing_id()),
                    "token-pieces")
    groups = max(1, round(pieces.count() / group_pieces))

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("piece", ignore_index=True)
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), capacity)
        return group.drop(columns=["piece", "pack_group"]).assign(
            sequence_id=bins * groups + key[0], offset=offsets)

    # The piece number was written with the piece, so a repeated task deals it alike.
    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("piece", F.lit(seed)), F.lit(groups)))
    kind = pieces.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("pack_group").applyInPandas(
        pack, f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
              "sequence_id bigint, offset bigint")


def packed_sequences(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(tables.load(spark, sf_dir, "documents"), path)
