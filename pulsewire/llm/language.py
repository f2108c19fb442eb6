"""Language identification with a small convolutional network over bytes, in numpy.

Each filter looks at 2, 3 or 4 neighbouring bytes of a fixed-length window; its largest
response in the window feeds a softmax over the learned languages.  A text's prediction
combines all of its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsewire.llm import words as W
from pulsewire.llm.tables import read, sample_per_group

WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Padding, the most frequent bytes of the training texts, and one symbol for all others.
SYMBOLS = 64
#: Labelled texts per language that the network learns from, and characters taken from each.
TEXTS_PER_LANGUAGE = 1000
FRAGMENT_CHARS = 1000
UNDETERMINED = "und"
#: Windows handled at a time.
_BATCH = 32


@dataclass
class LanguageModel:
    """Filter weights per width (offset, symbol, filter), their bias, and the softmax layer.

    ``alphabet`` maps a byte to one of ``SYMBOLS`` symbols; padding is symbol 0.
    """

    languages: list[str]
    alphabet: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def responses(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The largest response of each filter in each window, and where it is."""
        best, where = [], []
        for table in self.filters:
            span = symbols.shape[1] - len(table) + 1
            found = table[0].take(symbols[:, :span], axis=0)
            for k in range(1, len(table)):
                found += table[k].take(symbols[:, k : k + span], axis=0)
            at = found.argmax(axis=1)
            where.append(at)
            best.append(np.take_along_axis(found, at[:, None], axis=1)[:, 0])
        return np.concatenate(best, axis=1), np.concatenate(where, axis=1)

    def pair_tables(self) -> list[list[np.ndarray]]:
        """The same filters with two neighbouring symbols looked up at once."""
        tables = []
        for table in self.filters:
            pairs = [(table[k][:, None] + table[k + 1]).reshape(-1, FILTERS) for k in range(0, len(table) - 1, 2)]
            tables.append([*pairs, *([table[-1]] if len(table) % 2 else [])])
        return tables

    def largest(self, windows: np.ndarray, tables: list[list[np.ndarray]]) -> np.ndarray:
        """The largest response of each filter in each window of bytes."""
        symbols = self.alphabet[windows]
        pairs = symbols[:, :-1] * SYMBOLS + symbols[:, 1:]
        best = []
        for width, parts in zip(WIDTHS, tables, strict=True):
            span = windows.shape[1] - width + 1
            found = None
            for k, part in enumerate(parts):
                look = pairs if len(part) > SYMBOLS else symbols
                values = part.take(look[:, 2 * k : 2 * k + span], axis=0, mode="clip")
                found = values if found is None else np.add(found, values, out=found)
            best.append(found.max(axis=1))
        return np.concatenate(best, axis=1)

    def log_odds(self, windows: np.ndarray) -> np.ndarray:
        """Log probability of each language for each window."""
        tables = self.pair_tables()
        parts = [np.maximum(self.largest(windows[i : i + _BATCH], tables) + self.bias, 0) for i in range(0, len(windows), _BATCH)]
        return _log_softmax(np.concatenate(parts) @ self.weights + self.offset)


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def cut_windows(data: np.ndarray, offsets: np.ndarray, size: int = WINDOW_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of all rows, zero-padded at a row's end; the row and the length of each."""
    lengths = offsets[1:] - offsets[:-1]
    count = -(-lengths // size)
    row = np.repeat(np.arange(len(lengths)), count)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    begin = offsets[row] + nth * size
    used = np.minimum(size, offsets[row + 1] - begin)
    place = np.arange(size)
    at = begin[:, None] + place
    windows = np.where(place < used[:, None], data[np.minimum(at, max(len(data) - 1, 0))] if len(data) else 0, 0)
    return windows.astype(np.uint8), row, used


def train(texts: list[str], languages: list[str], epochs: int = 6, seed: int = 7) -> LanguageModel:
    """Fit a network by Adam on windows of the texts, some of them cut short at random.

    Languages weigh the same whatever their number of texts.
    """
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    data, offsets = W.text_bytes(pa.array(texts, pa.string()), lower=True)
    windows, row, used = cut_windows(data, offsets)
    target = np.searchsorted(names, np.array(languages, dtype=object).astype(str))[row]
    weight = (1 / np.bincount(target, minlength=len(names)))[target]
    weight /= weight.mean()

    frequent = np.argsort(-np.bincount(data, minlength=256), kind="stable")
    alphabet = np.full(256, SYMBOLS - 1, np.intp)
    alphabet[frequent[: SYMBOLS - 2]] = np.arange(1, SYMBOLS - 1)
    alphabet[0] = 0

    width = FILTERS * len(WIDTHS)
    model = LanguageModel(
        names, alphabet, [rng.normal(0, 0.3, (k, SYMBOLS, FILTERS)).astype(np.float32) for k in WIDTHS], np.zeros(width, np.float32),
        rng.normal(0, 0.1, (width, len(names))).astype(np.float32), np.zeros(len(names), np.float32))
    parameters = [*model.filters, model.bias, model.weights, model.offset]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for chosen in np.array_split(order, max(1, len(order) // 128)):
            x = windows[chosen].copy()
            short = rng.random(len(x)) < 0.3
            keep = np.where(short, np.minimum(used[chosen], rng.integers(8, 64, len(x))), WINDOW_BYTES)
            x[np.arange(WINDOW_BYTES) >= keep[:, None]] = 0
            x = alphabet[x]
            best, where = model.responses(x)
            hidden = np.maximum(best + model.bias, 0)
            error = np.exp(_log_softmax(hidden @ model.weights + model.offset))
            error[np.arange(len(x)), target[chosen]] -= 1
            error *= (weight[chosen] / len(x))[:, None]
            back = (error @ model.weights.T) * (hidden > 0)
            gradients = []
            for i, table in enumerate(model.filters):
                own = slice(i * FILTERS, (i + 1) * FILTERS)
                gradient = np.empty_like(table)
                for k in range(len(table)):
                    seen = np.take_along_axis(x, where[:, own] + k, axis=1)
                    cell = seen * FILTERS + np.arange(FILTERS)
                    gradient[k] = np.bincount(cell.ravel(), back[:, own].ravel(), SYMBOLS * FILTERS).reshape(SYMBOLS, FILTERS)
                gradients.append(gradient)
            gradients += [back.sum(0), hidden.T @ error, error.sum(0)]
            step += 1
            for value, gradient, (mean, square) in zip(parameters, gradients, moments, strict=True):
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient**2 - square)
                value -= (0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return model


def learn(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel | None:
    """Train on at most ``per_language`` fragments of labelled texts of each language.

    Distinct texts are counted and chosen by hash, so copies take no other text's place; a
    fragment starts anywhere in its text.  Rows without a text or language are left out; without
    any other rows there is no model.
    """
    usable = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null and text rlike '\\\\p{L}'")
    order = F.xxhash64("text")
    distinct = usable.select("lang", order.alias("order")).distinct().checkpoint()
    counts = distinct.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    # At most ``per_language`` rows of each language.
    chosen = sample_per_group(distinct, "lang", counts, per_language).select("lang", "order").checkpoint()
    start = F.pmod(order, F.greatest(F.length("text") - FRAGMENT_CHARS, F.lit(0)) + 1).cast("int") + 1
    pieces = usable.select("lang", order.alias("order"), F.substr("text", start, F.lit(FRAGMENT_CHARS)).alias("text"))
    rows = pieces.join(F.broadcast(chosen), ["lang", "order"]).groupBy("lang", "order").agg(F.min("text").alias("text")).collect()
    rows = sorted((r["lang"], r["text"]) for r in rows)
    return train([t for _, t in rows], [lang for lang, _ in rows]) if rows else None


def _predict(model: LanguageModel | None, column: pa.Array, lettered: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Language and probability of each text; both come from all windows of the text."""
    n = len(column)
    names, score = np.full(n, UNDETERMINED, dtype=object), np.zeros(n)
    data, offsets = W.text_bytes(column, lower=True)
    if model is not None and len(data):
        windows, row, used = cut_windows(data, offsets)
        odds = model.log_odds(windows) * used[:, None]
        total = np.stack([np.bincount(row, odds[:, j], n) for j in range(odds.shape[1])], axis=1)
        total = _log_softmax(total / np.maximum(offsets[1:] - offsets[:-1], 1)[:, None])
        known = lettered.to_numpy(zero_copy_only=False).astype(bool)
        names[known] = np.array(model.languages, dtype=object)[total.argmax(axis=1)][known]
        score[known] = np.exp(total.max(axis=1))[known]
    return names, score


def _has_letter(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id, ``lang_pred`` and ``score``, from the whole text.

    ``score`` is the probability of the predicted language, averaged over windows in log
    space.  A null text, or one without a letter, is ``und`` with score 0.  Repeated rows
    give repeated results; other columns are left out.
    """
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            names, score = _predict(shared.value, batch.column("text"), batch.column("lettered"))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(names, pa.string()), pa.array(score)], schema.names)

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), _has_letter(text_col).alias("lettered"))
    return source.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def keep_identified(docs: DataFrame, model: LanguageModel | None, least_score: float = 0.4, text_col: str = "text") -> DataFrame:
    """The rows whose text has a language of at least ``least_score``; columns stay the same."""
    shared, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            named = whole.rename_columns([f"c{i}" for i in range(whole.num_columns)])
            for batch in W.slices(iter([named]), f"c{place}"):
                names, score = _predict(shared.value, batch.column(place), batch.column(batch.num_columns - 1))
                kept = batch.filter(pa.array((names != UNDETERMINED) & (score >= least_score)))
                yield pa.RecordBatch.from_arrays(kept.columns[:-1], whole.schema.names[:-1])

    return docs.select("*", _has_letter(text_col)).mapInArrow(run, docs.schema)


def document_languages(spark, folder: str) -> DataFrame:
    """The predicted language of every document, from a model that a third of them never trained."""
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = learn(docs.where(~held_out))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
