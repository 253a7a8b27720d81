"""Pack tokenised documents into training sequences of a fixed length.

How the pieces fit together depends only on how many there are of each length, and
there are no more lengths than tokens in a sequence.  So the plan is made on that
small table of counts: pieces longer than a third of a sequence are matched, at
most two to a sequence, and shorter ones go to the smallest gap that holds them.
Each step of the plan fills a whole run of sequences alike.

Each task numbers its pieces of every length while it cuts them.  How many of that
length the tasks before it have completes the number, and the plan turns it into a
place.  So the tokens are never shuffled to be placed.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.frames import checkpointed, corpus_table, sent_if_small, stored

SEQUENCE_TOKENS = 1024
# Id that ends a document.
END_ID = 2
# Byte-level vocabulary: a token in base64 and its rank on each line.
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
# How that vocabulary splits a text before its bytes are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "number", "token_ids"]


class Slots(NamedTuple):
    """Places for ``count`` pieces of one length, in as many sequences from ``sequence`` on."""

    length: int
    first: int
    count: int
    sequence: int
    offset: int


def packing_plan(counts: np.ndarray, capacity: int) -> list[Slots]:
    """Places for ``counts[n]`` pieces of every length ``n`` from 1 to ``capacity``."""
    left = [int(c) for c in counts]
    given = [0] * len(left)
    # Runs of sequences with equal content: their number and the pieces in each.
    gaps: dict[int, list[tuple[int, list[tuple[int, int, int]]]]] = defaultdict(list)

    def take(length: int, number: int) -> int:
        first = given[length]
        given[length] += number
        left[length] -= number
        return first

    large = capacity // 3 + 1
    for length in range(capacity, large - 1, -1):
        while left[length]:
            fitting = range(min(length, capacity - length), large - 1, -1)
            partner = next((n for n in fitting if left[n] > (n == length)), None)
            if partner is None:
                number = left[length]
                gaps[capacity - length].append((number, [(length, take(length, number), 0)]))
                continue
            number = left[length] // 2 if partner == length else min(left[length], left[partner])
            pair = [(length, take(length, number), 0), (partner, take(partner, number), length)]
            gaps[capacity - length - partner].append((number, pair))
    for length in range(large - 1, 0, -1):
        while left[length]:
            gap = next((g for g in range(length, capacity) if gaps.get(g)), None)
            if gap is None:
                each = min(capacity // length, left[length])
                number = left[length] // each
                content = [(length, take(length, number), i * length) for i in range(each)]
                gaps[capacity - each * length].append((number, content))
                continue
            number, content = gaps[gap].pop()
            used = min(number, left[length])
            if used < number:
                gaps[gap].append((number - used, [(n, first + used, at) for n, first, at in content]))
            gaps[gap - length].append((used, [*content, (length, take(length, used), capacity - gap)]))
    plan, sequence = [], 0
    for runs in gaps.values():
        for number, content in runs:
            plan += [Slots(length, first, number, sequence, at) for length, first, at in content]
            sequence += number
    return plan


def text_encoder(vocabulary: str) -> tiktoken.Encoding:
    """The tokenizer of a vocabulary; names of special tokens in a text are ordinary text."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, vocabulary.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _pieces(vocabulary: str, capacity: int, end_id: int, with_ids: bool):
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(vocabulary)  # gone with the task, so other stages have its memory
        task = TaskContext.get().partitionId()
        numbers = [0] * (capacity + 1)
        for batch in batches:
            rows = []
            for owner, text in enumerate(batch.column("text")):
                ids = np.array([*encoder.encode_ordinary(text.as_py() or ""), end_id], dtype="<u4")
                first = len(ids) % capacity or capacity
                borders = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(borders, borders[1:])):
                    own = ids[start:end].tobytes()
                    place = (task, numbers[end - start])
                    rows.append((owner, piece, start, end - start, zlib.crc32(own), *place, own if with_ids else None))
                    numbers[end - start] += 1
            if rows:
                owners, *columns = zip(*rows)
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary())
                arrays = [pa.array(values, kind) for values, kind in zip(columns, kinds)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(owners)), *arrays], _PIECE_COLUMNS)

    return cut


def _places(plan: list[Slots]):
    """A column function: the place of the piece with a given length and number among those of its length."""
    table = np.array(sorted(plan), dtype=np.int64).reshape(-1, 5)
    starts = table[:, 0] << 48 | table[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        row = np.searchsorted(starts, length.to_numpy() << 48 | number.to_numpy(), side="right") - 1
        return pd.DataFrame(
            {"sequence_id": table[row, 3] + number.to_numpy() - table[row, 1], "offset": table[row, 4]}
        )

    return place


def pack_documents(
    documents: DataFrame,
    vocabulary: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    with_ids: bool = True,
) -> DataFrame:
    """All rows of ``documents(doc_id, text)`` as token ids, placed in sequences of ``capacity`` tokens.

    ``vocabulary`` is the content of a file of token ranks.  A document is its token
    ids followed by ``end_id``; only one that is longer than a sequence is cut, into
    full sequences after a first piece with what is left over.  Returns a row for each
    piece: ``doc_id, piece, start, length, ids_crc32, token_ids, sequence_id, offset``,
    where ``start`` counts the document's tokens before the piece, ``token_ids`` holds
    its ids as little-endian 32-bit numbers (null unless ``with_ids``), and
    ``ids_crc32`` is their checksum.

    Null texts are empty and consist of the end id; every repeated row is packed as a
    document of its own.  Other columns are ignored; an empty table gives no rows.
    """
    pieces = stored(
        documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            _pieces(vocabulary, capacity, end_id, with_ids),
            "doc_id long, piece int, start long, length long, ids_crc32 long, task int, number long, token_ids binary",
        )
    )
    counts = checkpointed(pieces.groupBy("length", "task").count())
    totals = np.zeros(capacity + 1, dtype=np.int64)
    for row in counts.groupBy("length").agg(F.sum("count").alias("count")).collect():  # one row for each length
        totals[row["length"]] = row["count"]
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = checkpointed(
        counts.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    )
    result = ["doc_id", "piece", "start", "length", "ids_crc32", "token_ids"]
    place = _places(packing_plan(totals, capacity))
    return (
        pieces.join(sent_if_small(firsts), ["length", "task"])
        .select(*result, place("length", F.col("first") + F.col("number")).alias("place"))
        .select(*result, "place.*")
    )


def assembled_sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences themselves, from the result of :func:`pack_documents`.

    Returns ``sequence_id, doc_ids, lengths, token_ids``: the documents of its pieces in
    order, how many tokens each piece has, and all ids as little-endian 32-bit numbers.
    """
    piece = F.struct("offset", "doc_id", "length", "token_ids")
    return (
        pieces.groupBy("sequence_id").agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
        .select(
            "sequence_id", F.col("pieces.doc_id").alias("doc_ids"), F.col("pieces.length").alias("lengths"),
            F.unhex(F.array_join(F.transform("pieces.token_ids", F.hex), "")).alias("token_ids"),
        )
    )


def read_vocabulary(path: str | None = None) -> str:
    """The content of a file of token ranks; by default the byte-level one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="ascii") as file:
        return file.read()


def run_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole corpus packed into sequences of 1024 tokens, with a checksum of each piece's ids."""
    documents = corpus_table(spark, data_dir, "documents")
    return pack_documents(documents, read_vocabulary(), with_ids=False).drop("token_ids")
