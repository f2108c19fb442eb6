"""URL rules by host and path, looked up in Bloom filter cascades instead of a join.

A cascade stores which keys of a known universe are listed.  Its first Bloom filter holds
the listed keys, the second the unlisted keys that the first one wrongly accepts, the third
the listed keys that the second wrongly accepts, and so on until nothing is wrongly accepted.
For every key of the universe the answer is then exact.  The universe here is every key that
any URL of the corpus can match, so no URL can meet a wrong answer.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from math import ceil, log, log2, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsewire.llm.tables import read, written
from pulsewire.llm.words import mix

ALLOW, BLOCK = "allow", "block"
#: Rules are written host first, then the start of the path.
DEFAULT_RULES = {"org/": ALLOW, "example.org/es/": BLOCK, "example.org/en/1": BLOCK, "com/fr/": ALLOW, "com/de/": BLOCK}
#: Largest filter that is collected and sent to the executors.
MAX_FILTER_BYTES = 256 << 20


@dataclass
class BloomFilter:
    words: np.ndarray
    bits: int
    hashes: int
    level: int

    @staticmethod
    def places(first: np.ndarray, second: np.ndarray, bits: int, hashes: int, level: int) -> np.ndarray:
        """Bit numbers of each key, a column for each hash function; levels are independent."""
        seed = mix(np.array([level + 1], np.uint64))
        a, b = mix(first ^ seed), mix(second + seed) | np.uint64(1)
        return (a[:, None] + np.arange(hashes, dtype=np.uint64) * b[:, None]) % np.uint64(bits)

    def has(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        at = self.places(first, second, self.bits, self.hashes, self.level)
        return ((self.words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)).all(axis=1)


@dataclass
class Cascade:
    """Exact membership for the keys it was built over."""

    levels: list[BloomFilter] = field(default_factory=list)

    def has(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        listed = np.zeros(len(first), bool)
        open_ = np.arange(len(first))
        for number, level in enumerate(self.levels):
            open_ = open_[level.has(first[open_], second[open_])]
            listed[open_] = number % 2 == 0
        return listed


def _arrays(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch.column(n).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) for n in names]


def _bloom(keys: DataFrame, count: int, wrong: float, level: int) -> BloomFilter:
    hashes = max(1, ceil(log2(1 / wrong)))
    bits = max(64, ceil(-count * log(wrong) / log(2) ** 2))
    if bits > 8 * MAX_FILTER_BYTES:
        raise ValueError(f"{count} keys need a filter of more than {MAX_FILTER_BYTES} bytes")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.unique(BloomFilter.places(*_arrays(batch, "first", "second"), bits, hashes, level))
            if len(at):
                word = at >> np.uint64(6)
                begin = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
                value = np.bitwise_or.reduceat(np.uint64(1) << (at & np.uint64(63)), begin)
                yield pa.RecordBatch.from_arrays([pa.array(word[begin].view(np.int64)), pa.array(value.view(np.int64))], ["word", "value"])

    words = np.zeros(-(-bits // 64), np.uint64)
    # At most one row for each word of the filter, whose size was checked above.
    rows = keys.mapInArrow(run, "word long, value long").groupBy("word").agg(F.bit_or("value").alias("value")).toPandas()
    words[rows["word"].to_numpy()] = rows["value"].to_numpy(np.int64).view(np.uint64)
    return BloomFilter(words, bits, hashes, level)


def build_cascade(keys: DataFrame) -> Cascade:
    """A cascade over distinct ``keys`` (``first``, ``second``: two hashes of a key; ``listed``).

    ``keys`` should be written or checkpointed.  Without listed keys nothing is a member.
    """
    inside, outside = keys.where("listed").select("first", "second"), keys.where("not listed").select("first", "second")
    n_inside, n_outside = inside.count(), outside.count()
    cascade = Cascade()
    while n_inside:
        level = len(cascade.levels)
        wrong = min(0.5, sqrt(0.5) * n_inside / max(n_outside, 1)) if level == 0 else 0.5
        bloom = _bloom(inside, n_inside, wrong, level)
        cascade.levels.append(bloom)

        def accepted(batches: Iterator[pa.RecordBatch], bloom: BloomFilter = bloom) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(bloom.has(*_arrays(batch, "first", "second"))))

        mistaken = outside.mapInArrow(accepted, outside.schema).checkpoint()
        inside, outside = mistaken, inside
        n_inside, n_outside = mistaken.count(), n_inside
    return cascade


def _hashes(key: Column) -> tuple[Column, Column]:
    return F.xxhash64(key), F.xxhash64(F.lit("second"), key)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    found = F.coalesce(url.contains("://"), F.lit(False))
    rest = F.expr("substring({0}, locate('://', {0}) + 3)".format("__url"))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.when(found, host).otherwise(""), F.when(found, path).otherwise("")


def candidate_keys(host: Column, path: Column, lengths: Sequence[int], depth: int) -> Column:
    """Every rule that could fit: the host or a parent domain, with each start of the path, longest first.

    Only domains of at most ``depth`` labels count, as many as the rules have.
    """
    labels = F.split(host, r"\.", -1)
    parents = F.transform(F.sequence(F.greatest(F.lit(1), F.size(labels) - depth + 1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*(F.lit(n) for n in sorted(lengths, reverse=True))), lambda n: n <= F.length(path))
    keys = F.flatten(F.transform(parents, lambda p: F.transform(starts, lambda n: F.concat(p, F.substring(path, F.lit(1), n)))))
    return F.array_sort(keys, lambda a, b: F.length(b) - F.length(a))


def judge_urls(pages: DataFrame, rules: dict[str, str], default: str = ALLOW, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Per row its id, ``host``, ``path``, the longest fitting ``rule`` and its ``verdict``.

    A rule fits its host and all subdomains if the path starts with the rule's path.
    Without a fitting rule, ``rule`` is null and the verdict is ``default``.  A null URL or one
    without ``://`` has an empty host and path and fits no rule.  Repeated rows give repeated
    results; other columns are left out.
    """
    lengths = sorted({len(rule) - rule.index("/") for rule in rules}) or [1]
    depth = max((rule[: rule.index("/")].count(".") + 1 for rule in rules), default=1)
    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("__url"))
    host, path = split_url(F.col("__url"))
    parsed = source.select("id", host.alias("host"), path.alias("path"))
    keyed = parsed.withColumn("keys", candidate_keys(F.col("host"), F.col("path"), lengths, depth))
    every = keyed.select(F.explode("keys").alias("key")).distinct()
    listed = pages.sparkSession.createDataFrame(sorted(rules.items()), "rule string, verdict string")
    hashed = listed.select(*(h.alias(n) for h, n in zip(_hashes(F.col("rule")), ("first", "second"), strict=True)), "verdict").collect()
    known = {verdict: {(r["first"], r["second"]) for r in hashed if r["verdict"] == verdict} for verdict in (ALLOW, BLOCK)}
    universe = written(every.select(*(h.alias(n) for h, n in zip(_hashes(F.col("key")), ("first", "second"), strict=True))), "url-keys")

    def of(verdict: str) -> Cascade:
        wanted = known[verdict]
        numbers = np.array(sorted(first for first, _ in wanted), np.int64)

        def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                first, second = (batch.column(n).to_numpy() for n in ("first", "second"))
                flags = np.isin(first, numbers)
                for i in np.flatnonzero(flags):
                    flags[i] = (int(first[i]), int(second[i])) in wanted
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(flags)], ["first", "second", "listed"])

        return build_cascade(universe.mapInArrow(mark, "first long, second long, listed boolean"))

    cascades = pages.sparkSession.sparkContext.broadcast([(verdict, of(verdict)) for verdict in (ALLOW, BLOCK)])
    schema = f"id {pages.schema[id_col].dataType.simpleString()}, host string, path string, rule string, verdict string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, keys = batch.num_rows, batch.column("keys")
            begin = keys.offsets.to_numpy().astype(np.int64) - keys.offsets[0].as_py()
            row = np.repeat(np.arange(n), np.diff(begin))
            first, second = (batch.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) for c in ("firsts", "seconds"))
            verdicts, best = np.full(n, default, dtype=object), np.full(n, -1)
            hit = np.full(len(first), -1)
            for number, (_, cascade) in enumerate(cascades.value):
                hit[cascade.has(first, second)] = number
            at = np.flatnonzero(hit >= 0)[::-1]
            best[row[at]] = at  # keys are ordered longest first, and the earliest is assigned last
            found = best >= 0
            verdicts[found] = np.array([v for v, _ in cascades.value], dtype=object)[hit[best[found]]]
            rules_ = keys.flatten().take(pa.array(best, pa.int64(), mask=~found)).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("host"), batch.column("path"), rules_, pa.array(verdicts, pa.string())], ["id", "host", "path", "rule", "verdict"])

    looked = keyed.select(
        "id", "host", "path", "keys", F.transform("keys", lambda k: _hashes(k)[0]).alias("firsts"), F.transform("keys", lambda k: _hashes(k)[1]).alias("seconds"))
    return looked.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def page_url_verdicts(spark, folder: str) -> DataFrame:
    """Every page's URL judged by the default rules."""
    return judge_urls(read(spark, folder, "pages"), DEFAULT_RULES)
