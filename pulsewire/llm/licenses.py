"""Recognising licence texts by a digest of their canonical form, in DataFrame operations only.

Texts that differ only in case, punctuation, white space, list marks, title and copyright lines
or equivalent spellings have the same canonical form.  Its digest is looked up among known licences, for
every document as a whole and for every line of it, since a notice is often a line of its own.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.llm.tables import read

#: Short notices that stand for a licence.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", "Licensed under the GNU General Public License, version 3."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "MPL-2.0": ["Licensed under the Mozilla Public License, version 2.0."],
}
#: Spellings that mean the same in a licence: the first becomes the second.
SPELLINGS = {
    "licence": "license", "licenced": "licensed", "sub license": "sublicense", "non infringement": "noninfringement", "acknowledgement": "acknowledgment",
    "favour": "favor", "merchantibility": "merchantability", "programme": "program", "noncommercial": "non commercial", "copyright owner": "copyright holder",
    "https": "http",
}
#: Words of which most known texts hold one, in any spelling.
SIGNS = ("licen", "software")
#: Line after which a text only explains how to apply the licence; many copies end there.
LAST_TERM = "END OF TERMS AND CONDITIONS"

_GAP = r"[^\p{L}\p{N}\n]"
_TITLE_WORDS = "the|new|revised|modified|simplified|original|or|and|[023]|two|three|zero|clause|licen[cs]e"
_NAMES = "mit|expat|x11|isc|zlib|libpng|0?bsd"
#: Lines that a licence text can have or lack: titles of short licences, copyright and reserved rights.
_OPTIONAL_LINES = "|".join([
    rf"{_GAP}*(?:(?:{_TITLE_WORDS}){_GAP}+)*(?:{_NAMES})(?:{_GAP}+(?:{_TITLE_WORDS}|{_NAMES}))*{_GAP}*",
    r"[^\p{L}\n]*(?:copyright\s*(?:\(c\)|©|[\d\[{<])|\(c\)\s*\d|©)[^\n]*",
    rf"{_GAP}*all{_GAP}+rights{_GAP}+reserved{_GAP}*",
])


def _tidy(text: Column) -> Column:
    """Lower case without punctuation, list marks or optional lines; lines stay apart."""
    kept = F.regexp_replace(F.lower(text), rf"(?m)^(?:(?:{_OPTIONAL_LINES})$|{_GAP}*(?:\d{{1,2}}|[a-z])[.)](?=[ \t]))", "")
    return F.regexp_replace(kept, r"[^\p{L}\p{N}\n]+", " ")


def _respell(text: Column) -> Column:
    for old, new in SPELLINGS.items():
        text = F.replace(text, F.lit(f" {old} "), F.lit(f" {new} "))
    return text


def _digest(tidy: Column) -> Column:
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(tidy, r"\s+", " ")), F.lit(" "))
    return F.sha2(_respell(words), 256)


def canonical_digest(text: Column) -> Column:
    """Digest of a text's canonical form; the same for texts that differ only in ways that do not matter."""
    return _digest(_tidy(text))


def _sign(text: str) -> str:
    """A piece that every spelling of ``text`` holds once in lower case."""
    text = text.lower()
    respelled = {word for pair in SPELLINGS.items() for side in pair for word in side.split()}
    return next((sign for sign in SIGNS if sign in text), None) or max(set(re.findall(r"[a-z]+", text)) - respelled, key=len, default="")


def license_table(spark: SparkSession, texts: list[tuple[str, str]]) -> DataFrame:
    """(``license``, ``digest``, ``sign``) of known (licence, text) pairs."""
    rows = [F.struct(F.lit(name).alias("license"), F.lit(text).alias("text"), F.lit(_sign(text)).alias("sign")) for name, text in texts]
    return spark.range(1).select(F.inline(F.array(*rows))).select("license", canonical_digest(F.col("text")).alias("digest"), "sign").distinct()


def known_licenses(spark: SparkSession) -> DataFrame:
    """The full texts and notices that this package holds."""
    texts = [(p.stem, p.read_text(encoding="utf-8")) for p in sorted(Path(__file__).with_name("license_texts").glob("*.txt"))]
    texts += [(name, text[: text.index(LAST_TERM) + len(LAST_TERM)]) for name, text in texts if LAST_TERM in text]
    return license_table(spark, texts + [(name, notice) for name, notices in NOTICES.items() for notice in notices])


def find_licenses(docs: DataFrame, licenses: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id, ``licenses`` (sorted, of the whole text and its lines) and ``whole``, the licence that the whole text is.

    Null, empty and blank texts have none.  Repeated rows give repeated results; other columns
    are left out.  ``licenses`` has one short row for each known text and is broadcast.  Texts
    without any known text's sign cannot match and are passed over early.
    """
    signs = [r["sign"] for r in licenses.select("sign").distinct().collect()]
    lower = F.lower(F.col(text_col))
    possible = docs.where(reduce(or_, (lower.contains(sign) for sign in signs), F.lit(False)))
    tidy = possible.select(F.xxhash64(id_col).alias("a"), F.xxhash64(text_col).alias("b"), _tidy(F.col(text_col)).alias("tidy"))
    rows = docs.select(F.col(id_col), F.xxhash64(id_col).alias("a"), F.xxhash64(text_col).alias("b"))
    lines = tidy.select("a", "b", F.explode(F.split("tidy", "\n")).alias("unit"), F.lit(False).alias("all")).where("unit rlike '[^ ]'")
    units = lines.unionByName(tidy.select("a", "b", F.col("tidy").alias("unit"), F.lit(True).alias("all")).where("unit rlike '[^ \\n]'"))
    found = units.withColumn("digest", _digest(F.col("unit"))).join(F.broadcast(licenses.select("license", "digest")), "digest")
    per_text = found.groupBy("a", "b").agg(F.sort_array(F.collect_set("license")).alias("licenses"), F.min(F.when(F.col("all"), F.col("license"))).alias("whole"))
    return rows.join(per_text, ["a", "b"], "left").select(
        F.col(id_col), F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"), "whole")


def document_licenses(spark, folder: str) -> DataFrame:
    """The known licences that each document is or names."""
    return find_licenses(read(spark, folder, "documents"), known_licenses(spark))
