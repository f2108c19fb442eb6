"""Packing tokenised documents into sequences of a fixed length.

Documents become pieces of at most one sequence.  Only a histogram of piece lengths is
needed to decide how lengths combine: the longest pieces are placed first, each time into
the open packs that are shortest so far, for all pieces of one length at once.  The result
is a short list of patterns with counts.  Pieces then find their place by their rank among
all pieces of the same length, so no piece passes through one task or the Spark driver.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsewire.llm.tables import read, sized, written
from pulsewire.llm.words import slices

SEQUENCE_TOKENS = 1024
#: Token that ends each document.
END_ID = 0
#: How byte-level BPE splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A run of white space that the pattern cannot split within tiktoken's stack.
LONG_SPACE = re.compile(r"\s{10000}")

Pattern = tuple[int, tuple[int, ...]]


def _whole_tokenizer(ranks: str) -> str:
    """The tokenizer's full description, the ``.json`` file of the same name as the ranks."""
    return os.path.splitext(ranks)[0] + ".json"


def _read_ranks(ranks: str) -> dict[bytes, int]:
    with open(ranks, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def token_bytes(ranks: str) -> list[bytes]:
    """The bytes of each token that merging can give, by id."""
    table = _read_ranks(ranks)
    return sorted(table, key=table.__getitem__)


def load_encoder(ranks: str, added: bool = True) -> Callable[[str], np.ndarray]:
    """Byte-level BPE from a file of base64 tokens and their ids, as a function from text to token ids.

    The added tokens of the full description are matched before merging, or, without
    ``added``, are plain text.  Texts with very long runs of white space go through the
    slower library that reads the full description; the ids are the same.
    """
    import tiktoken

    with open(_whole_tokenizer(ranks), encoding="utf-8") as whole:
        special = {token["content"]: token["id"] for token in json.load(whole)["added_tokens"]}
    fast = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=_read_ranks(ranks), special_tokens=special)

    @cache
    def slow():
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(_whole_tokenizer(ranks))
        tokenizer.encode_special_tokens = not added
        return tokenizer

    def encode(text: str) -> np.ndarray:
        if LONG_SPACE.search(text):
            return np.array(slow().encode(text, add_special_tokens=False).ids, "<u4")
        return fast.encode_to_numpy(text, allowed_special="all" if added else set(), disallowed_special=()).astype("<u4")

    return encode


def tokenize(docs: DataFrame, ranks: str, size: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of at most ``size`` tokens of every whole text, each text ended by ``END_ID``.

    ``ids`` holds little-endian unsigned 32-bit token ids.  ``part`` and ``nth`` number the
    pieces of one length within one task; write the result before using them.  A null text
    counts as empty and gives one piece with the end token; repeated rows give repeated
    pieces; other columns are left out.
    """
    schema = T.StructType([
        T.StructField("id", docs.schema[id_col].dataType), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()), T.StructField("part", T.LongType()), T.StructField("nth", T.LongType()),
    ])
    names = [f.name for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(ranks)
        part = TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        end = np.array([END_ID], "<u4")
        for batch in slices(batches):
            row, start, length, ids, total, nth = [], [], [], [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                tokens = np.concatenate([encode(text or ""), end])
                for at in range(0, len(tokens), size):
                    piece = tokens[at : at + size]
                    row.append(i)
                    start.append(at)
                    length.append(len(piece))
                    ids.append(piece.tobytes())
                    total.append(len(tokens))
                    nth.append(seen[len(piece)])
                    seen[len(piece)] += 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row, pa.int64())), *map(pa.array, (start, length)), pa.array(ids, pa.binary()),
                 pa.array(total, pa.int64()), pa.array([part] * len(row), pa.int64()), pa.array(nth, pa.int64())], names)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema).withColumnRenamed("id", id_col)


def pack_lengths(histogram: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[Pattern]:
    """How often to combine which lengths, so that every piece of ``histogram`` is placed once.

    Lengths go longest first into the shortest packs with room.  All packs of one pattern
    are extended together, so the work depends on the number of distinct lengths only.
    """
    open_packs: dict[int, list[Pattern]] = defaultdict(list)  # by free space
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        for free in range(size, length - 1, -1):
            while left and open_packs.get(free):
                count, lengths = open_packs[free].pop()
                used = min(count, left)
                if count > used:
                    open_packs[free].append((count - used, lengths))
                # Further pieces of this length can follow when the scan comes to the smaller space.
                open_packs[free - length].append((used, (*lengths, length)))
                left -= used
            if not left:
                break
        if left:
            each = size // length
            for held, times in ((each, left // each), (left % each, 1)):
                if held and times:
                    open_packs[size - held * length].append((times, (length,) * held))
    return [pattern for free in sorted(open_packs) for pattern in open_packs[free]]


def _slots(patterns: list[Pattern]) -> list[tuple[int, int, int, int, int, int]]:
    """Length, first rank, last rank, first sequence, offset and number of places of each length in each pattern."""
    used: dict[int, int] = defaultdict(int)
    slots, sequence = [], 0
    for count, lengths in patterns:
        offset = 0
        for length, run in groupby(lengths):
            held = len(list(run))
            slots.append((length, used[length], used[length] + count * held - 1, sequence, offset, held))
            used[length] += count * held
            offset += length * held
        sequence += count
    return slots


def place(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to written pieces; every piece gets exactly one place."""
    spark = pieces.sparkSession
    counts = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.createDataFrame(
        _slots(pack_lengths(histogram, size)), "length long, first_rank long, last_rank long, first_sequence long, first_offset long, held long")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(sized(before.checkpoint()), ["part", "length"]).withColumn("rank", F.col("before") + F.col("nth"))
    # The patterns depend on the number of distinct lengths only, at most one sequence's tokens.
    placed = ranked.join(F.broadcast(slots), "length").where(F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
    nth = F.col("rank") - F.col("first_rank")
    return placed.withColumns({
        "sequence_id": F.col("first_sequence") + F.floor(nth / F.col("held")), "offset": F.col("first_offset") + nth % F.col("held") * F.col("length"),
    }).drop("part", "nth", "before", "rank", "first_rank", "last_rank", "first_sequence", "first_offset", "held")


def pack(docs: DataFrame, ranks: str, size: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All texts as token pieces with their place in sequences of at most ``size`` tokens.

    See :func:`tokenize` for nulls, empty texts and repeated rows.  An empty table gives no rows.
    """
    return place(written(tokenize(docs, ranks, size, id_col, text_col), "token-pieces"), size)


def default_ranks() -> str:
    """The byte-level BPE ranks in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark, folder: str) -> DataFrame:
    """Every piece of every document with its place in a sequence and a checksum of its token ids."""
    packed = pack(read(spark, folder, "documents"), default_ranks())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
