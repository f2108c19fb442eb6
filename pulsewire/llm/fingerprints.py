"""Document fingerprints by MinHash over word shingles.

Every shingle's hash goes through 128 universal hash functions, and a fingerprint keeps the
smallest value of each.  Two fingerprints agree in about as many places as the shingle sets
have in common, so fingerprints tell how alike texts are without the texts.  To find alike
texts among many, fingerprints are cut into bands: only texts that agree in a whole band are
compared, on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsewire.llm import words as W
from pulsewire.llm.near_duplicates import shingle_sets
from pulsewire.llm.tables import written

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Hash functions, and those of them in one band.
FUNCTIONS = 128
BAND = 8
#: Hexadecimal digits that a fingerprint holds for each function.
DIGITS = 4
#: Shingles hashed at a time.
CHUNK = 1 << 15

_RANDOM = np.random.default_rng(1997)
_FACTORS = _RANDOM.integers(1, 2**63, FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _RANDOM.integers(0, 2**64, FUNCTIONS, dtype=np.uint64)


def signatures(column: pa.Array, n: int = SHINGLE_WORDS) -> np.ndarray:
    """One row of 16-bit values per text; all zero for a text without words."""
    data, offsets = W.text_bytes(column, lower=True)
    words = W.find_words(data, offsets)
    count = np.bincount(words.row, minlength=len(column))
    # A text of fewer than n words has one shingle, all its words.
    short = np.unique(count[(count > 0) & (count < n)]).tolist()
    rows, hashes = [], []
    for length, at, found in W.ngram_hashes(words, (*short, n)):
        own = count[words.row[at]] >= n if length == n else count[words.row[at]] == length
        rows.append(words.row[at[own]])
        hashes.append(found[own])
    row, value = np.concatenate(rows), np.concatenate(hashes)
    if len(short):
        order = np.argsort(row, kind="stable")
        row, value = row[order], value[order]
    smallest = np.full((FUNCTIONS, len(column)), 2**32, np.uint64)
    for begin in range(0, len(row), CHUNK):
        part, own = value[begin : begin + CHUNK], row[begin : begin + CHUNK]
        starts = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
        at, mixed = own[starts], np.empty_like(part)
        for i in range(FUNCTIONS):
            np.multiply(part, _FACTORS[i], out=mixed)
            np.add(mixed, _TERMS[i], out=mixed)
            np.right_shift(mixed, np.uint64(32), out=mixed)
            smallest[i, at] = np.minimum(smallest[i, at], np.minimum.reduceat(mixed, starts))
    # The low bits of a smallest value are spread evenly, however many shingles there are.
    return np.ascontiguousarray(smallest.T.astype(np.uint16))


def fingerprints(df: DataFrame, texts: dict[str, str], n: int = SHINGLE_WORDS) -> DataFrame:
    """``df`` with a fingerprint, under the name given in ``texts``, in place of each of these text columns.

    Equal texts have equal fingerprints.  Null, empty and blank texts have one of zeros only.
    Case of ASCII letters does not matter.  Repeated rows and other columns stay as they are.
    """
    others = [field for field in df.schema if field.name not in texts]
    schema = T.StructType([*others, *(T.StructField(name, T.StringType()) for name in texts.values())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(iter(texts))
        for batch in (part for whole in batches for part in W.slices([whole], first)):
            # A text that comes twice, in one column or in several, is read once.
            columns = [batch.column(name) for name in texts]
            coded = pc.dictionary_encode(pa.chunked_array(columns)).combine_chunks()
            coded = coded.chunk(0) if isinstance(coded, pa.ChunkedArray) else coded
            spelled = pa.array([row.astype(">u2").tobytes().hex() for row in signatures(coded.dictionary, n)] + ["0" * (FUNCTIONS * DIGITS)], pa.string())
            number = pc.fill_null(coded.indices, len(spelled) - 1)
            found = [spelled.take(number.slice(i * batch.num_rows, batch.num_rows)) for i in range(len(columns))]
            yield pa.RecordBatch.from_arrays([*(batch.column(field.name) for field in others), *found], schema.names)

    return df.select(*(field.name for field in others), *texts).mapInArrow(run, schema)


def likeness(one: Column, other: Column) -> Column:
    """The share of places in which two fingerprints agree, an estimate of their shingles' Jaccard similarity."""

    @F.pandas_udf(T.DoubleType())
    def agree(one: pd.Series, other: pd.Series) -> pd.Series:
        digits = [np.frombuffer("".join(side).encode(), f"S{DIGITS}").reshape(len(side), -1) for side in (one, other)]
        return pd.Series((digits[0] == digits[1]).mean(axis=1) if len(one) else [], dtype=float)

    return agree(one, other)


def _bands(fingerprint: str) -> Column:
    """Each band of a fingerprint with its number, as text."""
    width = BAND * DIGITS
    return F.array(*(F.concat(F.lit(f"{i}:"), F.substring(fingerprint, i * width + 1, width)) for i in range(FUNCTIONS // BAND)))


def find_alike(asked: DataFrame, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Per row of ``asked`` the documents that share most of its shingles: ``asked_id``, ``found_id`` and exact ``similarity``.

    Equal texts of ``docs`` count once, under their smallest id, with their number in ``copies``.
    Texts without words match nothing.  At a similarity of 0.8 a pair agrees in some band with a
    probability of 0.95, at 0.9 almost surely.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        found = fingerprints(df.withColumns({name: F.col("text"), f"{name}_key": F.md5("text")}), {"text": "fingerprint"}, n)
        return written(found.where(F.col("fingerprint") != "0" * (FUNCTIONS * DIGITS)), name)

    def banded(df: DataFrame, name: str) -> DataFrame:
        return df.select(f"{name}_key", F.explode(_bands("fingerprint")).alias("band"))

    questions = side(asked.select(F.col(id_col).alias("asked_id"), F.col(text_col).alias("text")).distinct(), "asked")
    once = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).groupBy("text").agg(F.min("id").alias("found_id"), F.count(F.lit(1)).alias("copies"))
    corpus = side(once, "found")
    pairs = banded(questions, "asked").join(banded(corpus, "found"), "band").select("asked_key", "found_key").distinct()
    both = pairs.join(questions.drop("fingerprint"), "asked_key").join(corpus.drop("fingerprint"), "found_key")
    schema = T.StructType([questions.schema["asked_id"], corpus.schema["found_id"], T.StructField("copies", T.LongType()), T.StructField("similarity", T.DoubleType())])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in W.slices([whole], "found")):
            sets = zip(*(shingle_sets(batch.column(name), n) for name in ("asked", "found")), strict=True)
            shared = [(len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b)) for a, b in sets]
            exact = pa.array([s / (total - s) for s, total in shared], pa.float64())
            kept = pc.greater_equal(exact, similarity - 1e-9)
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in schema.names[:3]), exact], schema.names).filter(kept)

    return both.select("asked_id", "found_id", "copies", "asked", "found").mapInArrow(verify, schema)
