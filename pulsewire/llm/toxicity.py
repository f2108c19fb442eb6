"""Toxicity scores from the nearest labelled examples.

A text is a TF-IDF vector over a bounded vocabulary.  Its first part holds the telling terms:
words and word beginnings that label 1 uses far more often, so that tone counts and not the
subject.  A text with such a term is compared by these alone.  Any other text is compared by rare
words of the examples, which finds copies of examples whatever their wording.

The exact cosines with the nearest examples come from inverted lists cut into blocks of examples.
Each list keeps its largest weight per block; blocks that cannot hold a nearer example are skipped.
The nearest examples vote by closeness, against a prior from all labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsewire.functions.ranking import top_k_per_group
from pulsewire.llm import words as W
from pulsewire.llm.tables import read, sample_per_group, sized, written

#: Labelled texts per label that serve as examples.
EXAMPLES = 3000
NEIGHBOURS = 15
#: Votes that the prior counts for.
PRIOR_VOTES = 1.0
#: Examples in a block of the inverted lists.
BLOCK = 64
#: Telling terms at most, the standard errors by which the labels must differ in one, and label 1's least share of its texts.
TELLING = 256
LEAST_DIFFERENCE = 5.0
LEAST_SHARE = 0.7
#: Bytes of the word beginnings that are terms beside whole words.
BEGINNINGS = (4, 6)
#: Rare words taken from each example without a telling term; one in ``RARE`` examples may hold a rare word.
RARE_WORDS = 16
RARE = 64

_TERM = np.full(256, 0x20, np.uint8)
_TERM[0x80:] = np.arange(0x80, 0x100)
_TERM[0x30:0x3A] = np.arange(0x30, 0x3A)
_TERM[0x61:0x7B] = _TERM[0x41:0x5B] = np.arange(0x61, 0x7B)


def find_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and code of every term occurrence, and whether it is a whole word."""
    data, offsets = W.text_bytes(column)
    data = _TERM[data]
    found = W.find_words(data, offsets)
    rows, codes, whole = [found.row], [found.hashes], [np.ones(len(found.row), bool)]
    for size in BEGINNINGS:
        long = found.ends - found.starts >= size
        starts, code = found.starts[long], np.full(int(long.sum()), size, np.uint64)
        for k in range(size):
            code = code << np.uint64(8) | data[starts + k]
        rows.append(found.row[long])
        codes.append(W.mix(code))
        whole.append(np.zeros(len(code), bool))
    return np.concatenate(rows), np.concatenate(codes), np.concatenate(whole)


class Vocabulary:
    """Finds the chosen terms of many texts at once; terms are numbered by ascending code."""

    def __init__(self, telling: np.ndarray, rare: np.ndarray):
        self.codes = np.union1d(telling, rare)
        self.telling = np.isin(self.codes, telling)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.codes >> np.uint64(44)] = True

    def counts(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, term number and count of each term that occurs, ordered by row."""
        row, code, _ = find_terms(column)
        at = np.flatnonzero(self.maybe[code >> np.uint64(44)])
        row, code = row[at], code[at]
        number = np.searchsorted(self.codes, code)
        known = np.zeros(len(code), bool)
        inside = number < len(self.codes)
        known[inside] = self.codes[number[inside]] == code[inside]
        size = max(len(self.codes), 1)
        pairs, counts = np.unique(row[known] * size + number[known], return_counts=True)
        return pairs // size, pairs % size, counts


@dataclass
class Weights:
    """A vocabulary with the weight of each term."""

    vocabulary: Vocabulary
    idf: np.ndarray

    def vectors(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Row, terms and unit-length weights of each text with a term."""
        row, term, count = self.vocabulary.counts(column)
        telling = self.vocabulary.telling[term]
        toned = np.bincount(row[telling], minlength=len(column)) > 0
        keep = telling == toned[row]
        row, term, weight = row[keep], term[keep], (1 + np.log(count[keep])) * self.idf[term[keep]]
        bounds = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1], [True]])) if len(row) else [0]
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield int(row[a]), term[a:b], weight[a:b] / np.sqrt((weight[a:b] ** 2).sum())


def _spread(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All positions of the given runs, one run after the other."""
    return np.repeat(begin - np.cumsum(length) + length, length) + np.arange(int(length.sum()))


class BlockIndex:
    """Inverted lists over the examples' vectors, in blocks with their largest weights."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], terms: int):
        self.size, self.blocks = len(vectors), -(-len(vectors) // BLOCK)
        example = np.repeat(np.arange(self.size), [len(t) for t, _ in vectors])
        term, value = (np.concatenate([v[i] for v in vectors] or [np.zeros(0)]) for i in (0, 1))
        order = np.lexsort((example, term))
        self.example, self.value, term = example[order], value[order], term[order].astype(np.int64)
        part = term * max(self.blocks, 1) + self.example // BLOCK
        self.begin = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])) if len(part) else np.zeros(0, np.int64)
        self.length = np.diff(np.append(self.begin, len(part)))
        self.block = self.example[self.begin] // BLOCK
        self.largest = np.maximum.reduceat(self.value, self.begin) if len(part) else self.value
        self.parts = np.searchsorted(term[self.begin], np.arange(terms + 1))

    def nearest(self, term: np.ndarray, weight: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of largest cosine above 0, nearest first, equals by position, and their cosines."""
        held = self.parts[term + 1] - self.parts[term]
        part, weight = _spread(self.parts[term], held), np.repeat(weight, held)
        bound = np.bincount(self.block[part], weight * self.largest[part], self.blocks)
        order = np.argsort(-bound, kind="stable")
        order = order[bound[order] > 0]
        turn = np.full(self.blocks, len(order))
        turn[order] = np.arange(len(order))
        found, cosines, done, step = np.zeros(0, np.int64), np.zeros(0), 0, 2
        # Rounding may set a bound slightly below a cosine, hence the margin.
        while done < len(order) and (len(found) < k or bound[order[done]] >= cosines[-1] - 1e-9):
            now = (turn[self.block[part]] >= done) & (turn[self.block[part]] < done + step)
            at = _spread(self.begin[part[now]], self.length[part[now]])
            sums = np.bincount(self.example[at], np.repeat(weight[now], self.length[part[now]]) * self.value[at], self.size)
            new = np.flatnonzero(sums > 0)
            found, cosines = np.concatenate([found, new]), np.concatenate([cosines, sums[new]])
            best = np.lexsort((found, -cosines.round(12)))[:k]
            found, cosines, done, step = found[best], cosines[best], done + step, step * 2
        return found, cosines


@dataclass
class Examples:
    """Labelled examples, ready to score texts."""

    weights: Weights
    index: BlockIndex
    ids: list
    labels: np.ndarray
    #: What an example's vote counts, as examples stand for different numbers of labelled texts.
    votes: np.ndarray
    prior: float

    def score(self, term: np.ndarray, weight: np.ndarray) -> tuple[float, list]:
        found, cosines = self.index.nearest(term, weight, NEIGHBOURS)
        votes = self.votes[found] * cosines / (1.05 - np.minimum(cosines, 1.0))
        score = (votes @ self.labels[found] + PRIOR_VOTES * self.prior) / (votes.sum() + PRIOR_VOTES)
        return float(score), [self.ids[i] for i in found[:3]]


def _choose_terms(sample: DataFrame, totals: dict[int, int], counts: dict[int, int]) -> Vocabulary:
    """The telling terms, and rare words of the examples without any: at most ``TELLING`` and ``RARE_WORDS`` an example."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            row, code, whole = find_terms(batch.column("text"))
            order = np.lexsort((code, row))
            row, code, whole = row[order], code[order], whole[order]
            first = np.ones(len(row), bool)
            first[1:] = (row[1:] != row[:-1]) | (code[1:] != code[:-1])
            at = pa.array(row[first])
            yield pa.RecordBatch.from_arrays(
                [batch.column("h").take(at), batch.column("label").take(at), pa.array(code[first].view(np.int64)), pa.array(whole[first])], ["h", "label", "term", "whole"])

    held = written(sample.select("h", "label", "text").mapInArrow(run, "h long, label int, term long, whole boolean"), "example_terms")
    size = [counts.get(y, 0) for y in (0, 1)]
    n = held.groupBy("term").agg(*(F.count_if(F.col("label") == y).alias(f"n{y}") for y in (0, 1)))
    pooled = (F.col("n0") + F.col("n1") + 1) / (sum(size) + 2)
    error = F.sqrt(pooled * (1 - pooled) * (1 / max(size[0], 1) + 1 / max(size[1], 1)))
    stands_for = [totals.get(y, 0) / max(size[y], 1) for y in (0, 1)]
    ones, zeros = F.col("n1") * stands_for[1], F.col("n0") * stands_for[0]
    difference = (F.col("n1") / max(size[1], 1) - F.col("n0") / max(size[0], 1)) / error
    n = n.withColumns({"difference": difference, "share": ones / (ones + zeros)}).checkpoint()
    telling = n.where((F.col("difference") >= LEAST_DIFFERENCE) & (F.col("share") >= LEAST_SHARE)).orderBy(F.desc("difference"), "term").limit(TELLING).select("term").checkpoint()
    toned = held.join(F.broadcast(telling), "term").select("h", "label").distinct()
    rare = n.where(F.col("n0") + F.col("n1") <= max(1, sum(size) // RARE)).select("term")
    wording = top_k_per_group(held.where("whole").join(toned, ["h", "label"], "left_anti").join(rare, "term"), ["h", "label"], [F.col("term")], RARE_WORDS)
    codes = [df.toArrow()["term"].to_numpy().astype(np.int64).view(np.uint64) for df in (telling, wording.select("term").distinct())]
    return Vocabulary(*codes)


def _document_frequencies(docs: DataFrame, text_col: str, vocabulary: Vocabulary) -> tuple[np.ndarray, int]:
    """In how many of all texts each chosen term occurs, and the number of texts."""
    size = len(vocabulary.codes)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size + 1, np.int64)
        for batch in W.slices(batches):
            _, term, _ = shared.value.counts(batch.column("text"))
            seen[:size] += np.bincount(term, minlength=size)[:size]
            seen[size] += batch.num_rows
        some = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(seen[some])], ["term", "n"])

    rows = docs.select(F.col(text_col).alias("text")).mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size + 1, np.int64)
    out[rows["term"].to_numpy()] = rows["n"].to_numpy()
    return out[:size], int(out[size])


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", examples: int = EXAMPLES) -> Examples | None:
    """Index at most ``examples`` labelled texts per label, chosen by hash; weights come from all texts.

    ``labels`` holds ids and labels 0 or 1; null labels are left out.  Without any labelled
    text there are no examples.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)").distinct().checkpoint()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    hashed = texts.select("id", F.xxhash64("text").alias("h")).join(sized(known), "id").groupBy("h", "label").agg(F.min("id").alias("id")).checkpoint()
    per_label = hashed.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    totals = {r["label"]: r["n"] for r in per_label.collect()}
    if not totals:
        return None
    chosen = sample_per_group(hashed, "label", per_label, examples, "h").select("id", "label", "h").checkpoint()
    # At most ``examples`` rows per label.
    sample = written(texts.join(F.broadcast(chosen), "id").where(F.xxhash64("text") == F.col("h")).dropDuplicates(["h", "label"]), "examples")
    counts = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    vocabulary = _choose_terms(sample, totals, counts)
    seen, total = _document_frequencies(docs, text_col, vocabulary)
    weights = Weights(vocabulary, np.log((1 + total) / (1 + seen)) + 1)
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    kind = T.StructType([
        T.StructField("id", docs.schema[id_col].dataType), T.StructField("label", T.IntegerType()), T.StructField("h", T.LongType()),
        T.StructField("heaviest", T.LongType()), T.StructField("terms", T.BinaryType()), T.StructField("weights", T.BinaryType())])

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            found = list(shared.value.vectors(batch.column("text")))
            at = pa.array([i for i, _, _ in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name).take(at) for name in ("id", "label", "h")), pa.array([int(t[w.argmax()]) for _, t, w in found], pa.int64()),
                 pa.array([t.astype("<i8").tobytes() for _, t, _ in found], pa.binary()), pa.array([w.astype("<f8").tobytes() for _, _, w in found], pa.binary())], kind.names)

    # Examples that share their heaviest term lie together, which keeps the other blocks' bounds low.
    rows = sample.select("id", "label", "h", "text").mapInArrow(vectors, kind).orderBy("heaviest", "h", "label").collect()
    index = BlockIndex([(np.frombuffer(r["terms"], "<i8"), np.frombuffer(r["weights"], "<f8")) for r in rows], len(vocabulary.codes))
    scale = {y: totals[y] / counts[y] for y in counts}
    votes = np.array([scale[r["label"]] for r in rows]) / min(scale.values())
    return Examples(weights, index, [r["id"] for r in rows], np.array([r["label"] for r in rows], float), votes, totals.get(1, 0) / sum(totals.values()))


def score_toxicity(docs: DataFrame, examples: Examples | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id, ``score`` (0 to 1, from the whole text) and ``evidence``, the ids of the nearest examples.

    A text without any term of the vocabulary, an empty or a null text gets the share of label 1 among
    all labelled texts, and 0 if nothing is labelled.  Repeated rows give repeated results;
    other columns are left out.
    """
    kind = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField("id", kind), T.StructField("score", T.DoubleType()), T.StructField("evidence", T.ArrayType(kind))])
    shared = docs.sparkSession.sparkContext.broadcast(examples)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = shared.value
        for batch in W.slices(batches):
            score, evidence = np.full(batch.num_rows, 0.0 if examples is None else examples.prior), [[] for _ in range(batch.num_rows)]
            for row, term, weight in examples.weights.vectors(batch.column("text")) if examples is not None else ():
                score[row], evidence[row] = examples.score(term, weight)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(score), pa.array(evidence, pa.list_(batch.schema.field("id").type))], schema.names)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema).withColumnRenamed("id", id_col)


def document_toxicity(spark, folder: str) -> DataFrame:
    """The toxicity of every document, from labels of which a fifth is held out."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = score_toxicity(docs, learn(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
