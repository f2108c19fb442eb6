"""The best documents for given questions by weighted term matches.

The grid of terms and documents is cut into ranges of documents.  Each range becomes a
K2-treap: a quadtree that stores only cells with postings, each with the largest impact
below it.  A question walks down one path for each of its terms, all of them at once and
over the same range of documents.  The sum of the paths' maxima bounds every score in a
range, so ranges are halved best first, and those that cannot reach the best ``k`` are left.

A term that occurs ``tf`` times in a document has the impact
``1000000000 tf div (1000 tf + 12 m)``, where ``m`` is 75 plus 25 times the document's length
over the average one.  A question adds up weight times impact over its terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import nsmallest
from itertools import batched
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsewire.functions.ranking import top_k_per_group
from pulsewire.llm import words as W
from pulsewire.llm.tables import read, written

#: Documents returned for each question.
BEST = 20
#: Questions answered in one pass over the documents.
QUESTIONS = 1000
#: Documents, and postings, that one treap covers at most.
RANGE_DOCUMENTS = 4096
RANGE_POSTINGS = 2_000_000
#: Ranges of documents halved at a time.
STEP = 256

# Letters of ASCII in lower case, digits and all other characters beyond ASCII; the rest parts terms.
_TERM = np.full(256, 0x20, np.uint8)
_TERM[0x80:] = np.arange(0x80, 0x100)
_TERM[0x30:0x3A] = np.arange(0x30, 0x3A)
_TERM[0x61:0x7B] = _TERM[0x41:0x5B] = np.arange(0x61, 0x7B)
_HELD = np.array([bin(mask).count("1") for mask in range(16)], np.int64)


def find_terms(column: pa.Array) -> W.Words:
    """All terms of the texts of a column; nulls have none."""
    data, offsets = W.text_bytes(column)
    return W.find_words(_TERM[data], offsets)


@dataclass
class Treap:
    """A quadtree over terms and documents; cells lie level by level, each level in z-order."""

    height: int
    #: Which quarters of each cell hold postings.
    masks: np.ndarray
    #: The first of each cell's quarters; the others follow it.
    first: np.ndarray
    #: How far each cell's largest impact lies below that of the cell around it.
    drops: np.ndarray
    largest: int

    @classmethod
    def build(cls, terms: np.ndarray, documents: np.ndarray, impacts: np.ndarray) -> Treap:
        """The treap of at least one posting; no pair of term and document comes twice."""
        height = max(int(max(terms.max(), documents.max())).bit_length(), 1)
        place = np.zeros(len(terms), np.int64)
        for bit in range(height):
            place |= (terms >> bit & 1) << (2 * bit + 1) | (documents >> bit & 1) << (2 * bit)
        order = np.argsort(place)
        place, top = place[order], impacts[order]
        masks, first, drops = [np.zeros(len(place), np.uint8)], [np.zeros(len(place), np.int64)], []
        for _ in range(height):
            around = place >> 2
            starts = np.flatnonzero(np.concatenate([[True], around[1:] != around[:-1]]))
            masks.append(np.bitwise_or.reduceat(np.left_shift(1, place & 3).astype(np.uint8), starts))
            first.append(starts)
            highest = np.maximum.reduceat(top, starts)
            drops.append(np.repeat(highest, np.diff(starts, append=len(place))) - top)
            place, top = around[starts], highest
        masks.reverse(), first.reverse(), drops.reverse()
        below = np.cumsum([len(level) for level in masks])
        # The last cell is empty; paths that end early stay there.
        return cls(
            height, np.concatenate([*masks, [0]]).astype(np.uint8), np.concatenate([*(f + b for f, b in zip(first, below, strict=True)), [0]]).astype(np.int32),
            np.concatenate([[0], *drops, [0]]).astype(np.int32), int(top[0]))

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of all that score ``least`` or more and are among the best ``k``, with all ties."""
        nowhere = len(self.masks) - 1
        cells, tops = np.zeros((1, len(terms)), np.int32), np.full((1, len(terms)), self.largest, np.int64)
        begin, level, bound = np.zeros(1, np.int64), np.zeros(1, np.int64), np.array([self.largest * int(weights.sum())])
        found, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while len(bound):
            chosen = np.argpartition(-bound, STEP)[:STEP] if len(bound) > STEP else np.arange(len(bound))
            rest = np.ones(len(bound), bool)
            rest[chosen] = False
            depth = self.height - 1 - level[chosen]
            term_bit = (terms[None, :] >> depth[:, None]) & 1
            parts = [(cells[rest], tops[rest], begin[rest], level[rest], bound[rest])]
            for half in (0, 1):
                at, quarter = cells[chosen], 2 * term_bit + half
                mask = self.masks[at]
                inner = np.where(mask >> quarter & 1, self.first[at] + _HELD[mask & ((1 << quarter) - 1)], nowhere)
                top = np.where(inner == nowhere, 0, tops[chosen] - self.drops[inner])
                parts.append((inner.astype(np.int32), top, begin[chosen] + (half << depth), level[chosen] + 1, top @ weights))
            cells, tops, begin, level, bound = (np.concatenate(column) for column in zip(*parts, strict=True))
            done = (level == self.height) & (bound >= least)
            if done.any():
                found.append(begin[done])
                scores.append(bound[done])
                known = np.concatenate(scores)
                if len(known) >= k:
                    least = max(least, int(np.partition(known, -k)[-k]))
            left = (level < self.height) & (bound >= least)
            cells, tops, begin, level, bound = cells[left], tops[left], begin[left], level[left], bound[left]
        found, scores = np.concatenate(found), np.concatenate(scores)
        return found[scores >= least], scores[scores >= least]


@dataclass
class Questions:
    """Texts to answer: the sorted hashes of all their terms, and each text's terms by number."""

    hashes: np.ndarray
    terms: list[np.ndarray]
    #: How often each text holds each of its terms.
    repeats: list[np.ndarray]

    @classmethod
    def of(cls, texts: list[str | None]) -> Questions:
        found = find_terms(pa.array(texts, pa.string()))
        hashes, number = np.unique(found.hashes, return_inverse=True)
        own = [np.unique(number[found.row == i], return_counts=True) for i in range(len(texts))]
        return cls(hashes, [terms for terms, _ in own], [repeats for _, repeats in own])


def _postings(docs: DataFrame, id_col: str, text_col: str, hashes: np.ndarray) -> DataFrame:
    """Per row its id, number of terms ``n``, and the numbers and counts of those terms that are asked for."""
    schema = T.StructType([
        T.StructField("id", docs.schema[id_col].dataType), T.StructField("n", T.LongType()),
        T.StructField("terms", T.ArrayType(T.LongType())), T.StructField("counts", T.ArrayType(T.LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            found = find_terms(batch.column("text"))
            number = np.minimum(np.searchsorted(hashes, found.hashes), max(len(hashes) - 1, 0))
            asked = hashes[number] == found.hashes if len(hashes) else np.zeros(len(number), bool)
            pairs, counts = np.unique(found.row[asked] * max(len(hashes), 1) + number[asked], return_counts=True)
            row, term = np.divmod(pairs, max(len(hashes), 1))
            bounds = pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.bincount(found.row, minlength=batch.num_rows)),
                 pa.ListArray.from_arrays(bounds, pa.array(term)), pa.ListArray.from_arrays(bounds, pa.array(counts))], schema.names)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)


def _figures(postings: DataFrame, size: int) -> tuple[int, int, np.ndarray]:
    """The number of rows with a term, their terms in all, and how many rows hold each of ``size`` terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size + 2, np.int64)
        for batch in batches:
            n = batch.column("n").to_numpy()
            held[:size] += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=size)[:size]
            held[size:] += (np.count_nonzero(n), n.sum())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 2)), pa.array(held)], ["term", "n"])

    # One row for each term of the questions.
    counted = postings.select("n", "terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    held = np.zeros(size + 2, np.int64)
    held[counted["term"].to_numpy()] = counted["n"].to_numpy()
    return int(held[size]), int(held[size + 1]), held[:size]


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Runs of rows that one treap covers."""
    held, rows, postings = [], 0, 0
    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            part = batch.slice(start, 512)
            size = len(part.column("terms").flatten())
            if held and (rows + part.num_rows > RANGE_DOCUMENTS or postings + size > RANGE_POSTINGS):
                yield pa.Table.from_batches(held)
                held, rows, postings = [], 0, 0
            held.append(part)
            rows, postings = rows + part.num_rows, postings + size
    if held:
        yield pa.Table.from_batches(held)


def _best(postings: DataFrame, asked: Questions, k: int) -> DataFrame:
    """(``question``, ``id``, ``score``): the best ``k`` rows of every task for each question."""
    schema = T.StructType([T.StructField("question", T.LongType()), postings.schema["id"], T.StructField("score", T.LongType())])
    documents, length, held = _figures(postings, len(asked.hashes))
    weights = np.array([floor(1000 * log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    # Terms lie in a treap by how common they are, so that neighbours have like impacts.
    place = np.argsort(np.argsort(held, kind="stable"))
    shared = postings.sparkSession.sparkContext.broadcast(asked)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value
        best: list[list[tuple]] = [[] for _ in asked.terms]
        kind = None
        for table in _ranges(batches):
            kind = table.schema.field("id").type
            ids, terms, tf = (table[name].combine_chunks() for name in ("id", "terms", "counts"))
            document = np.repeat(np.arange(len(ids)), terms.value_lengths().to_numpy())
            if not len(document):
                continue
            tf = tf.flatten().to_numpy()
            m = 75 + 25 * table["n"].to_numpy() * documents // length
            treap = Treap.build(place[terms.flatten().to_numpy()], document, 1_000_000_000 * tf // (1000 * tf + 12 * m[document]))
            for i, (own, repeats) in enumerate(zip(asked.terms, asked.repeats, strict=True)):
                if len(own):
                    found, scores = treap.search(place[own], weights[own] * repeats, k, -best[i][-1][0] if len(best[i]) == k else 1)
                    new = zip((-scores).tolist(), ids.take(pa.array(found)).to_pylist(), strict=True)
                    best[i] = nsmallest(k, [*best[i], *((score, d is not None, d) for score, d in new)])
        if kind is not None:
            rows = [(i, d, -score) for i, own in enumerate(best) for score, _, d in own]
            columns = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), kind, pa.int64()), strict=True)], schema.names)

    return postings.mapInArrow(run, schema)


def search(docs: DataFrame, items: DataFrame, k: int = BEST, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Per row of ``items`` its ``k`` best documents: item id, ``rank`` from 1, document id and ``score``.

    Only scores above 0 count; equal scores rank by ascending id, a missing id first.  Items
    without a term, or of which no document holds one, give no rows.  Null and empty texts
    have no terms.  Repeated documents rank each by itself, and so do repeated items.  Other
    columns are left out.  ``items`` is read in blocks of at most 1000 rows, each of which
    takes one pass over the documents.
    """
    spark, answers = docs.sparkSession, None
    kind = T.StructType([T.StructField("question", T.LongType()), T.StructField(item_col, items.schema[item_col].dataType)])
    for block in batched(items.select(item_col, text_col).toLocalIterator(), QUESTIONS):
        asked = Questions.of([row[1] for row in block])
        postings = written(_postings(docs, id_col, text_col, asked.hashes), "postings")
        best = top_k_per_group(_best(postings, asked, k), ["question"], [F.desc("score"), F.asc("id")], k)
        # One row for each question of the block.
        names = F.broadcast(spark.createDataFrame([(i, row[0]) for i, row in enumerate(block)], kind))
        found = best.join(names, "question").select(item_col, "rank", F.col("id").alias(id_col), "score")
        answers = found if answers is None else answers.union(found)
    if answers is None:
        empty = T.StructType([items.schema[item_col], T.StructField("rank", T.IntegerType()), docs.schema[id_col], T.StructField("score", T.LongType())])
        return spark.createDataFrame([], empty)
    return answers


def benchmark_sources(spark, folder: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return search(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
