"""Near-duplicate documents by bottom-k sketches and exact Jaccard similarity of word shingles.

One hash function orders all shingles; a document's sketch is its ``k`` smallest hashes.

1. Documents with equal shingle sets collapse into one node.
2. Similar nodes share many retained hashes, so each node is listed only under its rarest
   ones; the number it needs follows from how many two similar sketches must share.
3. Short lists propose all pairs of fitting size.  Long lists, as large families of copies
   make them, propose only the pairs with one chosen member.
4. The sketch of a pair's union estimates its similarity and discards clear misses.
5. What remains is confirmed on the full shingle sets and joined into components.
6. Members of a long list that ended up outside its main component are compared with all of
   its members, in blocks, so that no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, floor, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsewire.llm import words as W
from pulsewire.llm.components import components
from pulsewire.llm.tables import read, sized, written

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCH = 32
#: Lists up to this length propose all their pairs.
SHORT_LIST = 50
#: Documents of a long list compared at a time.
BLOCK = 400
#: How far, in standard deviations, an estimate may fall below the similarity sought.
SLACK = 4.5


def shingle_sets(column: pa.Array, n: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the n-word shingles of each text; of all its words if they are fewer."""
    data, offsets = W.text_bytes(column, lower=True)
    words = W.find_words(data, offsets)
    ((_, at, hashes),) = W.ngram_hashes(words, (n,))
    hashes = hashes.view(np.int64)
    bounds = np.searchsorted(words.row[at], np.arange(len(offsets)))
    counts = np.bincount(words.row, minlength=len(offsets) - 1)
    begin = np.cumsum(counts) - counts
    sets = []
    for row, count in enumerate(counts.tolist()):
        if count >= n:
            sets.append(np.unique(hashes[bounds[row] : bounds[row + 1]]))
        elif count:
            whole = np.uint64(count)
            for word in words.hashes[begin[row] : begin[row] + count]:
                whole = W.mix(np.array([whole ^ word], np.uint64))[0]
            sets.append(np.array([whole], np.uint64).view(np.int64))
        else:
            sets.append(hashes[:0])
    return sets


def similar(a: np.ndarray, b: np.ndarray, similarity: float) -> bool:
    """Whether two non-empty sorted sets reach a Jaccard similarity."""
    merged = np.sort(np.concatenate([a, b]))
    shared = int(np.count_nonzero(merged[1:] == merged[:-1]))
    return shared >= similarity * (len(merged) - shared) - 1e-9


def sketches(docs: DataFrame, id_col: str, text_col: str, n: int, k: int) -> DataFrame:
    """Per row: ``id``, set size ``n``, a 128-bit digest of the set and its ``k`` smallest hashes."""
    schema = T.StructType([
        T.StructField("id", docs.schema[id_col].dataType), T.StructField("n", T.LongType()), T.StructField("a", T.LongType()),
        T.StructField("b", T.LongType()), T.StructField("sketch", T.ArrayType(T.LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            sets = shingle_sets(batch.column("text"), n)
            first = np.array([s.view(np.uint64).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
            second = np.array([W.mix(s.view(np.uint64) + np.uint64(7)).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(first), pa.array(second),
                 pa.array([s[:k] for s in sets], pa.list_(pa.int64()))], schema.names)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)


def _listed_under(n: Column, similarity: float, k: int) -> Column:
    """How many of its rarest retained hashes a node needs, so that similar nodes meet in a list."""
    sampled = floor(similarity * k - SLACK * sqrt(similarity * (1 - similarity) * k))
    whole = F.least(F.ceil(n * similarity - 1e-9), k - F.floor(n * ((1 - similarity) / similarity) + 1e-9))
    return (F.least(n, F.lit(k)) - F.when(n <= k, whole).otherwise(max(1, sampled)) + 1).cast("int")


def _inverted_lists(nodes: DataFrame, similarity: float, k: int) -> DataFrame:
    """(``value``, ``node``, ``n``, ``size``): nodes under the rarest of their retained hashes."""
    retained = nodes.select("node", "n", F.explode("sketch").alias("value"))
    common = retained.groupBy("value").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    counted = retained.join(common, "value", "left")
    ordered = counted.groupBy("node", "n").agg(F.sort_array(F.collect_list(F.struct(F.coalesce("df", F.lit(1)).alias("df"), "value"))).alias("by_df"))
    used = ordered.select("node", "n", F.explode(F.slice("by_df", F.lit(1), _listed_under(F.col("n"), similarity, k))).alias("e")).where("e.df > 1")
    used = written(used.select("node", "n", "e.value"), "inverted-lists")
    return used.join(used.groupBy("value").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "value")


def _proposed(lists: DataFrame, similarity: float) -> DataFrame:
    """Pairs (``u``, ``v``) to compare; all of short lists, those with one member of long lists."""
    fits = (F.col("n") >= similarity * F.col("m") - 1e-9) & (F.col("m") >= similarity * F.col("n") - 1e-9)
    short = lists.where(F.col("size") <= SHORT_LIST).select("value", "node", "n")
    other = short.select("value", F.col("node").alias("peer"), F.col("n").alias("m"))
    pairs = short.join(other, "value").where((F.col("node") < F.col("peer")) & fits)
    long = lists.where(F.col("size") > SHORT_LIST)
    # The choice depends on the value, so a family listed under many values has many centres.
    centre = long.groupBy("value").agg(F.min(F.struct(F.xxhash64("value", "node").alias("h"), F.col("node").alias("peer"), F.col("n").alias("m"))).alias("c"))
    stars = long.join(centre.select("value", "c.peer", "c.m"), "value").where((F.col("node") != F.col("peer")) & fits)
    return pairs.select("node", "peer").union(stars.select("node", "peer")).select(F.least("node", "peer").alias("u"), F.greatest("node", "peer").alias("v")).distinct()


def _likely(pairs: DataFrame, nodes: DataFrame, similarity: float, k: int) -> DataFrame:
    """Pairs whose union's sketch does not rule the similarity out."""
    def side(name: str) -> DataFrame:
        return nodes.select(F.col("node").alias(name), F.col("sketch").alias(f"s{name}"), F.col("n").alias(f"n{name}"))

    joined = pairs.join(side("u"), "u").join(side("v"), "v")
    # The sketches of two small sets are the sets themselves, so their whole union counts.
    small = (F.col("nu") <= k) & (F.col("nv") <= k)
    union = F.slice(F.array_sort(F.array_union("su", "sv")), F.lit(1), F.when(small, 2 * k).otherwise(k))
    shared = F.size(F.array_intersect(union, F.array_intersect("su", "sv")))
    slack = F.when(small, 1e-9).otherwise(SLACK * sqrt(similarity * (1 - similarity) / k))
    return joined.where(shared >= (similarity - slack) * F.size(union)).select("u", "v")


def _texts(docs: DataFrame, wanted: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(``node``, ``text``) of the ``wanted`` nodes, one row each."""
    found = docs.select(F.col(id_col).alias("node"), F.col(text_col).alias("text"))
    return found.join(sized(wanted.distinct().checkpoint()), "node", "left_semi")


def _confirmed(pairs: DataFrame, docs: DataFrame, id_col: str, text_col: str, n: int, similarity: float) -> DataFrame:
    pairs = pairs.checkpoint()
    texts = written(_texts(docs, pairs.select(F.explode(F.array("u", "v")).alias("node")), id_col, text_col), "compared-texts")
    both = pairs.join(texts.toDF("u", "text"), "u").join(texts.toDF("v", "other"), "v")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            sides = []
            for name in ("text", "other"):
                coded = pc.dictionary_encode(batch.column(name))
                sets = shingle_sets(coded.dictionary, n)
                sides.append([sets[i] for i in coded.indices.to_pylist()])
            yield batch.select(["u", "v"]).filter(pa.array([similar(a, b, similarity) for a, b in zip(*sides, strict=True)], pa.bool_()))

    return both.select("u", "v", "text", "other").mapInArrow(run, pairs.schema)


def _outsiders(lists: DataFrame, found: DataFrame, docs: DataFrame, id_col: str, text_col: str, n: int, similarity: float) -> DataFrame | None:
    """Links between members of long lists that the chosen members left in different components."""
    long = lists.where(F.col("size") > SHORT_LIST).select("value", "node", "size")
    labelled = long.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    counts = labelled.groupBy("value", "component").agg(F.count(F.lit(1)).alias("members"))
    main = counts.groupBy("value").agg(F.max(F.struct("members", "component")).alias("m"), F.sum("members").alias("all")).where(F.col("m.members") < F.col("all"))
    open_ = labelled.join(main.select("value", F.col("m.component").alias("main"), (F.col("all") - F.col("m.members")).alias("outside")), "value").checkpoint()
    if open_.isEmpty():
        return None
    blocks, chunks = F.ceil(F.col("size") / BLOCK).cast("int"), F.ceil(F.col("outside") / BLOCK).cast("int")
    spread = F.pmod(F.xxhash64("node"), F.lit(1 << 20)).cast("int")
    zero = F.lit(0)
    inside = open_.select("value", "node", "component", F.lit(False).alias("out"), (spread % blocks).alias("block"), F.explode(F.sequence(zero, chunks - 1)).alias("chunk"))
    outside = open_.where("component <> main").select("value", "node", "component", F.lit(True).alias("out"), F.explode(F.sequence(zero, blocks - 1)).alias("block"), (spread % chunks).alias("chunk"))
    texts = written(_texts(docs, open_.select("node"), id_col, text_col), "family-texts")
    rows = inside.unionByName(outside).join(texts, "node")
    kind = open_.schema["node"].dataType
    schema = T.StructType([T.StructField("u", kind), T.StructField("v", kind)])

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        text = table["text"]
        sets = shingle_sets(text.chunk(0) if text.num_chunks else pa.array([], pa.string()), n)
        nodes, labels, out = table["node"].to_pylist(), table["component"].to_pylist(), table["out"].to_pylist()
        members = [i for i, o in enumerate(out) if not o and len(sets[i])]
        links = []
        if members:
            values, codes = np.unique(np.concatenate([sets[i] for i in members]), return_inverse=True)
            sizes = np.array([len(sets[i]) for i in members])
            begin = np.cumsum(sizes) - sizes
            for i in (i for i, o in enumerate(out) if o and len(sets[i])):
                held = np.isin(values, sets[i], assume_unique=True)
                shared = np.add.reduceat(held[codes].astype(np.int64), begin)
                near = np.flatnonzero(shared >= similarity * (sizes + len(sets[i]) - shared) - 1e-9)
                reached = {labels[members[j]]: nodes[members[j]] for j in near.tolist()}
                links += [(nodes[i], other) for label, other in reached.items() if label != labels[i]]
        return pa.table({"u": pa.array([u for u, _ in links], table.schema.field("node").type), "v": pa.array([v for _, v in links], table.schema.field("node").type)})

    return rows.groupBy("value", "block", "chunk").applyInArrow(compare, schema).distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY, k: int = SKETCH,
) -> DataFrame:
    """Per row its id, ``n_shingles``, ``component_id`` (the smallest id it is linked with, directly or not) and ``kept``.

    A text without words, or a null, has no shingles and is linked with nothing.  Rows that
    share an id count as one document.  A row without an id is not linked and is kept.  Other
    columns are left out.
    """
    sketched = written(sketches(docs, id_col, text_col, shingle_words, k), "sketches")
    usable = sketched.where("n > 0 and id is not null")
    classes = usable.groupBy("a", "b").agg(F.min("id").alias("node"))
    members = written(usable.join(classes, ["a", "b"]), "members")
    nodes = members.where("id = node").dropDuplicates(["a", "b"]).select("node", "n", "sketch")
    lists = _inverted_lists(nodes, similarity, k).checkpoint()
    likely = _likely(_proposed(lists, similarity), nodes, similarity, k)
    # Copies of one text under several ids, and several texts under one id, are links as well.
    links = _confirmed(likely, docs, id_col, text_col, shingle_words, similarity).union(members.select("id", "node").where("id <> node")).checkpoint()
    found = components(links).checkpoint()
    more = _outsiders(lists, found, docs, id_col, text_col, shingle_words, similarity)
    if more is not None:
        more = more.checkpoint()
        if not more.isEmpty():
            found = components(links.union(more)).checkpoint()
    labelled = sketched.select("id", "n").join(found, F.col("id") == F.col("node"), "left")
    component = F.when(F.col("n") > 0, F.coalesce("component", "id")).otherwise(F.col("id"))
    return labelled.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, that of the smallest id; columns stay the same.

    Rows without an id or without words stay.  Of rows that share an id, one stays.
    """
    judged = near_duplicates(docs, id_col, text_col, shingle_words, similarity).where(F.col(id_col).isNotNull())
    per_id = judged.groupBy(id_col).agg(F.count(F.lit(1)).alias("n"), F.min("kept").alias("kept")).checkpoint()
    left = docs.join(sized(per_id.where("not kept").select(id_col).checkpoint()), id_col, "left_anti").select(*docs.columns)
    repeated = per_id.where("kept and n > 1").select(id_col).checkpoint()
    if repeated.isEmpty():
        return left
    once = left.join(sized(repeated), id_col, "left_semi").dropDuplicates([id_col])
    return left.join(sized(repeated), id_col, "left_anti").select(*docs.columns).unionByName(once.select(*docs.columns))


def document_duplicates(spark, folder: str) -> DataFrame:
    """Groups of documents that share most of their two-word shingles."""
    return near_duplicates(read(spark, folder, "documents"), shingle_words=2)
