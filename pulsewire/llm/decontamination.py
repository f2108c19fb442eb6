"""Removing benchmark passages from training documents, in DataFrame operations only.

Benchmark texts are cut into windows of consecutive words.  A document that holds a window
also holds one of its runs of half that length at a fixed stride, so a first scan looks up
only those runs in a broadcast set.  Every window of the documents found that way is then
looked up among the benchmark's.  Windows themselves are the join key, so each hit is an
equal passage and not only an equal hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsewire.llm.tables import read, sized

WINDOW_WORDS = 10
#: Words of a text handled in one row; neighbouring rows overlap by a window.
BLOCK_WORDS = 2000
#: Windows that may be broadcast (about 500 MB at most); more are joined with a shuffle.
BROADCAST_WINDOWS = 4_000_000

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_words(text: Column) -> Column:
    """Words of a text, A-Z lower-cased: runs of digits, letters a-z and characters beyond ASCII."""
    return F.array_remove(F.split(F.translate(text, _UPPER, _LOWER), _SEPARATORS + "+"), "")


def _windows(words: Column, length: int, first: Column) -> Column:
    """All windows of ``length`` words with their length and the number of their first word."""
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - length)).otherwise(F.array().cast("array<int>"))
    # Elements are read one by one: slicing would copy the whole array for every window.
    return F.transform(starts, lambda i: F.struct(
        F.lit(length).alias("length"), (first + i).alias("at"), F.concat_ws(" ", *(F.get(words, i + k) for k in range(length))).alias("window")))


def benchmark_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """Distinct (``item``, ``window``, ``length``); an item of fewer than ``size`` words is one window."""
    words = benchmark.select(F.col(id_col).cast("string").alias("item"), split_words(F.col(text_col)).alias("words")).where("size(words) > 0")
    whole = words.where(F.size("words") < size).select("item", F.array_join("words", " ").alias("window"), F.size("words").alias("length"))
    cut = words.select("item", F.explode(_windows(F.col("words"), size, F.lit(1))).alias("w")).select("item", "w.window", "w.length")
    return cut.union(whole).distinct()


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows with two hashes as their key, so that null and repeated ids need no care."""
    return docs.withColumns({"__id": F.xxhash64(id_col), "__text": F.xxhash64(text_col)})


def _run(length: int) -> int:
    return (length + 1) // 2


def scan(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per distinct document: its key, ``n_words`` and ``suspect``, false if no window of ``items`` can occur in it.

    A window of ``n`` words covers a whole run of ``n / 2`` words wherever such runs start
    every ``n / 2 + 1`` words, so all other runs can be left out.
    """
    # At most as many lengths as a window has words.
    lengths = sorted(r["length"] for r in items.select("length").distinct().collect())
    runs = [items.where(F.col("length") == n).select(F.explode(_windows(F.split("window", " "), _run(n), F.lit(1))).alias("w")).select("w.window") for n in lengths]
    words = _keyed(docs.select(id_col, text_col), id_col, text_col).select("__id", "__text", split_words(F.col(text_col)).alias("words"))
    sized_words = words.select("__id", "__text", "words", F.greatest(F.size("words"), F.lit(0)).cast("long").alias("n_words"))
    key = ["__id", "__text", "n_words"]
    if not runs:
        return sized_words.select(*key, F.lit(False).alias("suspect")).distinct()
    known = runs[0]
    for more in runs[1:]:
        known = known.union(more)
    looked = F.concat(*(_runs_at_stride(F.col("words"), _run(n), n - _run(n) + 1) for n in lengths))
    scanned = sized_words.select(*key, F.explode_outer(looked).alias("window"))
    found = scanned.join(sized(known.distinct().withColumn("known", F.lit(True)).checkpoint(), BROADCAST_WINDOWS), "window", "left")
    return found.groupBy(*key).agg(F.coalesce(F.max("known"), F.lit(False)).alias("suspect"))


def _runs_at_stride(words: Column, length: int, stride: int) -> Column:
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - length, F.lit(stride))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.concat_ws(" ", *(F.get(words, i + k) for k in range(length))))


def find_hits(docs: DataFrame, items: DataFrame, scanned: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """Per distinct document with a hit: its key, merged word ranges and the items that occur in it.

    ``spans`` holds ranges (``first``, ``end``) of word numbers from 1; ``n_hit`` counts
    their words.  ``items`` is sorted as strings.
    """
    known = items.select("window", "length").distinct().checkpoint()
    lengths = sorted(r["length"] for r in known.select("length").distinct().collect()) or [size]
    suspects = scanned.where("suspect").select("__id", "__text").checkpoint()
    searched = _keyed(docs.select(id_col, text_col), id_col, text_col).join(sized(suspects), ["__id", "__text"], "left_semi").dropDuplicates(["__id", "__text"])
    words = searched.select("__id", "__text", split_words(F.col(text_col)).alias("words"))
    begins = F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(BLOCK_WORDS))
    blocks = words.where("size(words) > 0").select(
        "__id", "__text", F.explode(F.transform(begins, lambda b: F.struct(b.alias("first"), F.slice("words", b, BLOCK_WORDS + size - 1).alias("words")))).alias("b"))
    every = F.concat(*(_windows(F.col("b.words"), n, F.col("b.first")) for n in lengths))
    windows = blocks.select("__id", "__text", F.explode(every).alias("w")).select("__id", "__text", "w.*")
    hits = windows.join(sized(known, BROADCAST_WINDOWS), ["window", "length"]).distinct().checkpoint()

    key = ["__id", "__text"]
    ordered = Window.partitionBy(*key).orderBy("at", "length")
    reach = F.max(F.col("at") + F.col("length")).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    starts = hits.select(*key, "at", "length", (F.col("at") > F.coalesce(reach, F.lit(0))).cast("int").alias("new"))
    ranges = starts.withColumn("nth", F.sum("new").over(ordered)).groupBy(*key, "nth").agg(
        F.min("at").alias("first"), F.max(F.col("at") + F.col("length")).alias("end"))
    spans = ranges.groupBy(*key).agg(F.sum(F.col("end") - F.col("first")).alias("n_hit"), F.sort_array(F.collect_list(F.struct("first", "end"))).alias("spans"))
    occurring = hits.select(*key, "window").distinct().join(sized(items.select("item", "window"), BROADCAST_WINDOWS), "window")
    named = occurring.select(*key, "item").distinct().groupBy(*key).agg(F.sort_array(F.collect_list("item")).alias("items"))
    return spans.join(named, key)


def decontaminate(docs: DataFrame, benchmark: DataFrame, remove: str = "documents", id_col: str = "doc_id", text_col: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without benchmark passages; the columns stay the same.

    ``remove="documents"`` drops every document with a hit; ``remove="spans"`` cuts out the hit
    words with what separates them from the word before.  Null and empty texts stay.
    An empty benchmark changes nothing.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove must be 'documents' or 'spans'")
    items = benchmark_windows(benchmark, size=size).checkpoint()
    found = find_hits(docs, items, scan(docs, items, id_col, text_col), id_col, text_col, size).select("__id", "__text", "spans").checkpoint()
    keyed = _keyed(docs, id_col, text_col)
    if remove == "documents":
        return keyed.join(sized(found.drop("spans")), ["__id", "__text"], "left_anti").select(*docs.columns)
    any_case = _WORD.replace(r"\x3A-\x60", r"\x3A-\x40\x5B-\x60")
    between = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
    pieces = F.regexp_extract_all(text_col, F.lit(f"{between}*{any_case}+|{between}+$"), F.lit(0))
    kept = F.filter(pieces, lambda p, i: ~F.exists("spans", lambda s: (i + 1 >= s["first"]) & (i + 1 < s["end"])))
    cut = F.when(F.col("spans").isNull(), F.col(text_col)).otherwise(F.array_join(kept, ""))
    return keyed.join(sized(found), ["__id", "__text"], "left").withColumn(text_col, cut).select(*docs.columns)


def contamination_report(spark, folder: str) -> DataFrame:
    """Per document: its words, how many lie in benchmark passages, and which items occur."""
    docs = read(spark, folder, "documents")
    items = benchmark_windows(read(spark, folder, "benchmark")).checkpoint()
    scanned = scan(docs, items).checkpoint()
    found = find_hits(docs, items, scanned).drop("spans")
    rows = _keyed(docs, "doc_id", "text").select("doc_id", "__id", "__text")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return rows.join(scanned, ["__id", "__text"]).join(found, ["__id", "__text"], "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
