"""Aligning the tokens that two tokenizers make of the same text.

Texts are tokenised whole, by byte-level BPE (left) and by pieces (right), and both results
are laid over the text's bytes.  Where tokens of both start with a space at the same byte,
a new window begins.  Most windows hold one word, so alignments repeat: each is worked out
once per distinct pair of id tuples and looked up afterwards.

Within a window, tokens of both sides that end at the same byte close a group, and every
left token is linked with the right tokens that share a byte with it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsewire.llm import packing
from pulsewire.llm import words as W
from pulsewire.llm.tables import read, sized, written

#: Alignments that a task remembers, and the tokens that such a window holds at most.
REMEMBERED = 500_000
WINDOW_TOKENS = 64

Alignment = tuple[str, list[int]]


@lru_cache(maxsize=1)
def _tokenizers(ranks: str, pieces: str):
    """Both tokenizers as functions of a text, and the bytes of each of their tokens."""
    import sentencepiece

    left, right = packing.load_encoder(ranks, added=False), sentencepiece.SentencePieceProcessor(model_file=pieces)
    left_bytes = packing.token_bytes(ranks)
    right_bytes = [
        bytes([int(piece[3:5], 16)]) if right.is_byte(i) else piece.replace("▁", " ").encode()
        for i, piece in enumerate(map(right.id_to_piece, range(right.vocab_size())))]
    return left, lambda text: np.array(right.encode(text), np.int64), left_bytes, right_bytes


def align_window(left: list[int], right: list[int], left_size: list[int], right_size: list[int]) -> Alignment:
    """Groups such as ``a1,a2|b1;a3|b2`` and the links (left id times right vocabulary, plus right id)."""
    vocabulary = len(right_size)
    if len(left) == len(right) == 1:
        return f"{left[0]}|{right[0]}", [left[0] * vocabulary + right[0]]
    left_text, right_text = [*map(str, left)], [*map(str, right)]
    groups, links = [], []
    i = j = first_i = first_j = 0
    # How far the current left token reaches beyond the end of the current right one.
    ahead = left_size[left[0]] - right_size[right[0]]
    while True:
        links.append(left[i] * vocabulary + right[j])
        if ahead <= 0:
            i += 1
        if ahead >= 0:
            j += 1
        if ahead == 0:
            one = left_text[first_i] if i - first_i == 1 else ",".join(left_text[first_i:i])
            other = right_text[first_j] if j - first_j == 1 else ",".join(right_text[first_j:j])
            groups.append(f"{one}|{other}")
            first_i, first_j = i, j
            if i == len(left):
                return ";".join(groups), links
            ahead = left_size[left[i]] - right_size[right[j]]
        elif ahead < 0:
            ahead += left_size[left[i]]
        else:
            ahead -= right_size[right[j]]


def _span_hashes(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ids from each start to the next."""
    step, back = np.uint64(0xD1342543DE82EF95), np.uint64(pow(0xD1342543DE82EF95, -1, 1 << 64))

    def powers(base: np.uint64) -> np.ndarray:
        return np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(ids), base)]), dtype=np.uint64)

    sums = np.concatenate([[np.uint64(0)], np.cumsum(W.mix(ids.astype(np.uint64) + np.uint64(1)) * powers(step)[:-1], dtype=np.uint64)])
    ends = np.append(starts[1:], len(ids))
    return W.mix((sums[ends] - sums[starts]) * powers(back)[starts] + (ends - starts).astype(np.uint64))


class Aligner:
    """Aligns batches of texts and remembers the alignments of short windows."""

    def __init__(self, ranks: str, pieces: str):
        self.left, self.right, self.left_bytes, self.right_bytes = _tokenizers(ranks, pieces)
        self.lengths = [[len(token) for token in side] for side in (self.left_bytes, self.right_bytes)]
        self.sizes = [np.array(side, np.int64) for side in self.lengths]
        self.spaced = [np.array([token[:1] == b" " for token in side]) for side in (self.left_bytes, self.right_bytes)]
        self.known: dict[tuple[bytes, bytes], Alignment] = {}

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both sides, or None unless the tokens of both spell a space and the text."""
        if not text:
            return None
        spaced = " " + text
        left, right, raw = self.left(spaced), self.right(text), spaced.encode()
        same = all(b"".join(map(side.__getitem__, ids.tolist())) == raw for side, ids in ((self.left_bytes, left), (self.right_bytes, right)))
        return (left.astype(np.int64), right) if same else None

    def _window(self, left: np.ndarray, right: np.ndarray) -> Alignment:
        key = (left.tobytes(), right.tobytes())
        found = self.known.get(key)
        if found is None:
            found = align_window(left.tolist(), right.tolist(), *self.lengths)
            if len(left) + len(right) <= WINDOW_TOKENS:
                if len(self.known) >= REMEMBERED:
                    self.known.clear()
                self.known[key] = found
        return found

    def align(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, str, np.ndarray, np.ndarray]]:
        """Per text: left, right tokens, groups, the groups' text, distinct links and how often each occurs."""
        both = [self.tokens(text) for text in texts]
        kept = [pair for pair in both if pair]
        nothing = (0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64))
        if not kept:
            yield from (nothing for _ in texts)
            return
        ids = [np.concatenate([pair[side] for pair in kept]) for side in (0, 1)]
        ends = [np.cumsum(size[own]) for size, own in zip(self.sizes, ids, strict=True)]
        total = int(ends[0][-1])
        starts = [np.concatenate([[0], end[:-1]]) for end in ends]
        marked, ending = np.zeros((2, total), bool), np.zeros((2, total + 1), bool)
        for side in (0, 1):
            marked[side, starts[side][self.spaced[side][ids[side]]]] = True
            ending[side, ends[side]] = True
        anchor = marked[0] & marked[1]
        windows = [np.flatnonzero(anchor[start]) for start in starts]
        hashes = _span_hashes(ids[0], windows[0]) * np.uint64(0x9E3779B97F4A7C15) + _span_hashes(ids[1], windows[1])
        _, example, number = np.unique(hashes, return_index=True, return_inverse=True)
        (left, right), cuts = ids, []
        for window, own in zip(windows, ids, strict=True):
            cuts += [window[example].tolist(), np.append(window, len(own))[example + 1].tolist()]
        found = [self._window(left[a:b], right[c:d]) for a, b, c, d in zip(*cuts, strict=True)]
        spelled = np.array([text for text, _ in found], object)[number]
        held = np.array([len(links) for _, links in found])
        begin, links = (np.cumsum(held) - held)[number], np.fromiter(chain.from_iterable(links for _, links in found), np.int64)
        grouped = np.concatenate([[0], np.cumsum(ending[1][ends[0]])])
        at_left = at_window = 0
        for pair in both:
            if pair is None:
                yield nothing
                continue
            end = at_left + len(pair[0])
            last_window = int(np.searchsorted(windows[0], end))
            own = slice(at_window, last_window)
            n = held[number[own]]
            codes = links[np.repeat(begin[own] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            yield (len(pair[0]), len(pair[1]), int(grouped[end] - grouped[at_left]), ";".join(spelled[own].tolist()), *np.unique(codes, return_counts=True))
            at_left, at_window = end, last_window


def align(docs: DataFrame, ranks: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id, ``n_a`` and ``n_b`` tokens, ``n_groups``, the ``groups``, and its distinct ``links``.

    The left side sees a space before the text, as the right one adds it itself; special
    tokens within texts are plain text.  ``groups`` lists the ids as ``a1,a2|b1;a3|b2,b3``.
    ``links`` are pairs of ids ``a`` and ``b`` with their number ``n``.  Null and empty texts,
    and those that one of the tokenizers changes, have no tokens.  ``row`` numbers the rows.
    Repeated rows give repeated results; other columns are left out.
    """
    link = T.ArrayType(T.LongType())
    schema = T.StructType([
        T.StructField("row", T.LongType()), T.StructField("id", docs.schema[id_col].dataType), T.StructField("n_a", T.LongType()), T.StructField("n_b", T.LongType()),
        T.StructField("n_groups", T.LongType()), T.StructField("groups", T.StringType()), T.StructField("pairs", link), T.StructField("counts", link)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, row = Aligner(ranks, pieces), TaskContext.get().partitionId() << 33
        for batch in W.slices(batches):
            n_a, n_b, n_groups, groups, codes, counts = zip(*aligner.align(batch.column("text").to_pylist()), strict=True)
            bounds = pa.array(np.concatenate([[0], np.cumsum([len(c) for c in codes])]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + batch.num_rows)), batch.column("id"), *(pa.array(column, pa.int64()) for column in (n_a, n_b, n_groups)), pa.array(groups, pa.string()),
                 *(pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(column))) for column in (codes, counts))], schema.names)
            row += batch.num_rows

    size = len(_tokenizers(ranks, pieces)[3])
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)
    links = F.transform(F.arrays_zip("pairs", "counts"), lambda e: F.struct(
        F.floor(e.pairs / size).cast("int").alias("a"), (e.pairs % size).cast("int").alias("b"), e.counts.alias("n")))
    return found.select("row", F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "groups", links.alias("links"))


def translation_counts(aligned: DataFrame) -> DataFrame:
    """(``a``, ``b``, ``total``, ``best``): how often ids are linked in all rows, and whether no other ``a`` is linked more often with ``b``."""
    counts = aligned.select(F.explode("links").alias("l")).groupBy("l.a", "l.b").agg(F.sum("l.n").alias("total")).checkpoint()
    most = counts.groupBy("b").agg(F.max("total").alias("most"))
    return counts.join(most, "b").select("a", "b", "total", (F.col("total") == F.col("most")).alias("best"))


def judge_links(aligned: DataFrame) -> DataFrame:
    """Written rows of :func:`align` with ``n_links``, ``n_best`` of them to the most frequent partner, and ``count_sum`` of their totals."""
    totals = sized(translation_counts(aligned).checkpoint())
    used = aligned.select("row", F.explode("links").alias("l")).select("row", "l.*").join(totals, ["a", "b"])
    sums = used.groupBy("row").agg(
        F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("total")).alias("count_sum"))
    return aligned.join(sums, "row", "left").na.fill(0, ["n_links", "n_best", "count_sum"])


def document_alignments(spark, folder: str) -> DataFrame:
    """How two tokenizers' tokens match in every document, with a digest of the groups."""
    aligned = align(read(spark, folder, "documents"), packing.default_ranks(), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    kept = written(aligned.withColumn("groups_sha256", digest).drop("groups"), "alignments")
    return judge_links(kept).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
