"""Quality rules on repetition: how much of a text lies in n-grams and lines that it repeats."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsewire.llm import words as W

#: Largest share of a text's characters that may lie in repeats of an n-gram, by n.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of a text's characters that may lie in repeats of a line.
LINE_LIMIT = 0.20

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "dup_line_chars"]


def _measure(column: pa.Array, lengths: tuple[int, ...]) -> dict[str, np.ndarray]:
    data, offsets = W.text_bytes(column)
    n = len(offsets) - 1
    words = W.find_words(data, offsets)
    total = len(words.starts)
    inside = W.is_word_byte(data)
    chars_before = np.concatenate([[0], np.cumsum(inside & ((data & 0xC0) != 0x80), dtype=np.int64)])
    chars = chars_before[words.ends] - chars_before[words.starts]
    out = {
        "n_words": np.bincount(words.row, minlength=n),
        "word_chars": chars_before[offsets[1:]] - chars_before[offsets[:-1]],
        "n_symbols": W.per_row(_SYMBOL[data], offsets),
    }

    breaks = data == 0x0A
    cuts = np.unique(np.concatenate([offsets, np.flatnonzero(breaks), np.flatnonzero(breaks) + 1]))
    starts, ends = cuts[:-1], cuts[1:]
    line_chars = chars_before[ends] - chars_before[starts]
    starts, ends, line_chars = starts[line_chars > 0], ends[line_chars > 0], line_chars[line_chars > 0]
    rows = np.searchsorted(offsets, starts, "right") - 1
    again = W.repeated(W.hash_spans(data, starts, ends), rows, first=False)
    out["n_dup_lines"] = np.bincount(rows[again], minlength=n)
    out["dup_line_chars"] = np.bincount(rows[again], line_chars[again], minlength=n)

    for length, at, hashes in W.ngram_hashes(words, (3, *lengths)):
        if length == 3:
            hit = W.covered(at[W.repeated(hashes, words.row[at], first=True)], 3, total)
            out["n_repeat_words"] = np.bincount(words.row[hit], minlength=n)
        if length in lengths:
            hit = W.covered(at[W.repeated(hashes, words.row[at], first=False)], length, total)
            out[f"dup_{length}gram_chars"] = np.bincount(words.row[hit], chars[hit], minlength=n)
    return out


def repetition(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lengths: tuple[int, ...] = tuple(NGRAM_LIMITS)) -> DataFrame:
    """Per row of ``docs``: its id and counts of words, characters and repeats in its whole text.

    ``dup_<n>gram_chars`` and ``dup_line_chars`` count word characters in occurrences of an
    n-gram or line after the first; overlaps count once.  ``n_repeat_words`` counts words in
    3-word windows that occur twice or more, the first included.  A null or empty text has
    zeros; repeated rows give repeated results; other columns of ``docs`` are left out.
    """
    names = [*_COUNTS, *(f"dup_{n}gram_chars" for n in sorted(lengths))]
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), *(T.StructField(c, T.LongType()) for c in names)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            found = _measure(batch.column("text"), lengths)
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(found[c].astype(np.int64)) for c in names)], ["id", *names])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema).withColumnRenamed("id", id_col)


def repetition_verdict(measured: DataFrame, ngram_limits: dict[int, float] | None = None, line_limit: float = LINE_LIMIT) -> DataFrame:
    """Adds ``repetitive``: whether the characters in repeated n-grams or lines exceed a limit.

    A text without words is not repetitive.
    """
    limits = NGRAM_LIMITS if ngram_limits is None else ngram_limits
    over = F.col("dup_line_chars") > line_limit * F.col("word_chars")
    for n, limit in limits.items():
        over = over | (F.col(f"dup_{n}gram_chars") > limit * F.col("word_chars"))
    return measured.withColumn("repetitive", over)


def repetition_report(spark, folder: str) -> DataFrame:
    """Repetition counts of every document and whether it passes the basic and the coverage rules."""
    from pulsewire.llm.tables import read

    judged = repetition_verdict(repetition(read(spark, folder, "documents")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    coverage = [c for c in judged.columns if c.startswith("dup_")]
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~F.col("repetitive")).alias("kept"), *coverage,
    )
