"""Replacing personal data and secrets in texts by keyed surrogates of the same kind.

A surrogate is drawn from the values that look like the original: same length, punctuation,
letter case and script, valid octets in an address, a valid check digit in a card number, a
given name of the same gender and script.  The draw is a keyed permutation of those values
that leaves none in place.  So one value has the same surrogate in every document, two values
never share one, and no table of replacements has to be kept or shuffled.

A person is recognised by a title; further mentions of the same names in the text, with or
without title, get the same surrogates.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsewire.llm.tables import read
from pulsewire.llm.words import slices

#: Common given names by gender and script.
GIVEN_NAMES = {
    ("female", "latin"): "Anna Clara Elena Emma Ines Julia Laura Lucia Maria Marie Nora Paula Sarah Sofia".split(),
    ("male", "latin"): "Adam Carlos Daniel David Felix Hugo Jean John Lucas Max Michael Pablo Paul Peter Thomas".split(),
    ("female", "cyrillic"): "Анна Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    ("male", "cyrillic"): "Алексей Андрей Дмитрий Иван Михаил Николай Павел Сергей".split(),
}
_TITLES = "Mr Mrs Ms Dr Herr Frau Monsieur Madame Mme Señor Señora Г-н Г-жа".split()

_NAME = r"[A-ZÀ-ÖØ-ÞА-ЯЁ][a-zß-öø-ÿа-яё]+"
_CAPITALISED = rf"{_NAME}(?:-{_NAME})?"
_TITLE = rf"(?:{'|'.join(_TITLES)})\b\.? "
_LEADING_TITLES = re.compile(rf"(?:{_TITLE})*")
_WHOLE_NAME = re.compile(rf"(?<!\w){_NAME}(?!\w)")
#: Country codes have one to three digits, and none begins with another.
_COUNTRY = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_PHONE_DIGIT = r"(?:[ \u00a0\u202f./()-]{0,3}\d)"
ENTITY = re.compile(
    r"(?P<email>(?<![\w.+-])[\w.+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})"
    r"|(?P<ip>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d))"
    rf"|(?P<phone>(?<!\w)(?:\+[17]{_PHONE_DIGIT}{{10}}(?!\d)|{_COUNTRY}{_PHONE_DIGIT}{{7,14}}(?!\d)"
    r"|(?:\(\d{2,4}\)|\d{3})[ .-]\d{3,4}[ .-]\d{3,4}(?![-.]?\d)))"
    r"|(?P<iban>\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b)"
    r"|(?P<number>(?<![\d.])\d(?:[ -]?\d){11,18}(?!\d))"
    r"|(?P<access_key>\b(?:AKIA|ASIA)[A-Z0-9]{16}\b)"
    r"|(?P<secret>(?i:\b(?:token|secret|password|passwd|api[_-]?key)\b)[ \t]*[=:][ \t]*[\"']?[A-Za-z0-9_+/=.-]{8,})"
    rf"|(?P<person>\b(?:{_TITLE})+{_CAPITALISED}(?: {_CAPITALISED})?)"
)

#: Every entity holds a digit, an ``@`` or one of these words, and none runs over a line's end.
_SIGNS = re.compile("[0-9@]")
_SIGN_WORDS = [*_TITLES, "AKIA", "ASIA"]
#: These count in any letter case.
_KEY_WORDS = ["token", "secret", "passw", "api_key", "api-key", "apikey"]
_ANY_SIGN = re.compile("|".join(["[0-9@]", *_SIGN_WORDS, f"(?i:{'|'.join(_KEY_WORDS)})"]))

_LETTER_SETS = [
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "àáâãäåèéêëìíîïòóôõöùúûü", "ÀÁÂÃÄÅÈÉÊËÌÍÎÏÒÓÔÕÖÙÚÛÜ",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
]
_SET_OF = {c: s for s in _LETTER_SETS for c in s}
_LOW_OCTETS, _EDGE_OCTETS = [str(n) for n in range(1, 255)], ["0", "255"]

#: Symbols of a value that are permuted together.
BLOCK_SYMBOLS = 512


class Permutation:
    """A keyed permutation of ``0 .. size - 1`` without fixed points (for sizes above 1)."""

    ROUNDS = 6

    def __init__(self, key: bytes, size: int, label: str):
        self.key, self.size, self.label = key, size, label.encode()
        self.half = max(1, ((size - 1).bit_length() + 1) // 2)

    def _mask(self, number: int, half: int) -> int:
        message = self.label + bytes([number]) + half.to_bytes((self.half + 7) // 8, "big")
        found = b"".join(hashlib.blake2b(message + bytes([i]), key=self.key).digest() for i in range(self.half // 512 + 1))
        return int.from_bytes(found, "big") & ((1 << self.half) - 1)

    def _forward(self, value: int) -> int:
        while True:  # a result outside the range is permuted again
            left, right = value >> self.half, value & ((1 << self.half) - 1)
            for i in range(self.ROUNDS):
                left, right = right, left ^ self._mask(i, right)
            value = left << self.half | right
            if value < self.size:
                return value

    def _back(self, value: int) -> int:
        while True:
            left, right = value >> self.half, value & ((1 << self.half) - 1)
            for i in reversed(range(self.ROUNDS)):
                left, right = right ^ self._mask(i, left), left
            value = left << self.half | right
            if value < self.size:
                return value

    def __call__(self, value: int) -> int:
        return self._back((self._forward(value) + 1) % self.size)


def _redraw(key: bytes, label: str, symbols: list[str], sets: list) -> list[str]:
    """Other symbols from the same sets, by a permutation of all their combinations.

    Long values are permuted in blocks, which keeps different values different as well.
    """
    if len(sets) > BLOCK_SYMBOLS:
        parts = range(0, len(sets), BLOCK_SYMBOLS)
        return [c for i in parts for c in _redraw(key, f"{label} at {i}", symbols[i : i + BLOCK_SYMBOLS], sets[i : i + BLOCK_SYMBOLS])]
    size = value = 0
    if sets:
        size = 1
        for symbol, choices in zip(symbols, sets, strict=True):
            value = value * len(choices) + choices.index(symbol)
            size *= len(choices)
    if size < 2:
        return symbols
    value = Permutation(key, size, f"{label}:{len(sets)}:{size}")(value)
    drawn = []
    for choices in reversed(sets):
        value, at = divmod(value, len(choices))
        drawn.append(choices[at])
    return drawn[::-1]


def _redraw_text(key: bytes, label: str, text: str) -> str:
    places = [i for i, c in enumerate(text) if c in _SET_OF]
    out = list(text)
    for i, c in zip(places, _redraw(key, label, [text[i] for i in places], [_SET_OF[text[i]] for i in places]), strict=True):
        out[i] = c
    return "".join(out)


def luhn_digit(digits: str) -> str:
    """The digit that completes a card number."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _name(key: bytes, word: str) -> str:
    for (gender, script), names in GIVEN_NAMES.items():
        if word in names:
            return _redraw(key, f"{gender} {script}", [word], [names])[0]
    known = {n for names in GIVEN_NAMES.values() for n in names}
    drawn = _redraw_text(key, "surname", word)
    while drawn in known:  # taken by the lists above
        drawn = _redraw_text(key, "surname", drawn)
    return drawn


@lru_cache(maxsize=100_000)
def surrogate(kind: str, value: str, key: bytes) -> str:
    """The replacement for one detected value."""
    if kind == "ip":
        octets = [str(int(o)) for o in value.split(".")]
        return ".".join(_redraw(key, kind, octets, [_LOW_OCTETS if o in _LOW_OCTETS else _EDGE_OCTETS for o in octets]))
    if kind == "email":
        name, _, top = value.rpartition(".")
        return f"{_redraw_text(key, kind, name.lower())}.{top}"
    if kind == "phone":
        prefix = re.match(_COUNTRY, value)
        start = prefix.end() if prefix else 0
        digits = [c for c in value[start:] if c.isdigit()]
        drawn = iter(_redraw(key, kind, digits, [("01" if d in "01" else "23456789") if i == 0 else "0123456789" for i, d in enumerate(digits)]))
        return value[:start] + "".join(next(drawn) if c.isdigit() else c for c in value[start:])
    if kind == "number":
        digits = re.sub(r"\D", "", value)
        valid = luhn_digit(digits[:-1]) == digits[-1]
        if valid:
            changed = _redraw_text(key, "card", digits[:-1])
            changed += luhn_digit(changed)
        else:
            changed = _redraw_text(key, kind, digits)
            while luhn_digit(changed[:-1]) == changed[-1]:  # such numbers are surrogates of valid ones
                changed = _redraw_text(key, kind, changed)
        drawn = iter(changed)
        return "".join(next(drawn) if c.isdigit() else c for c in value)
    if kind in ("access_key", "iban"):
        kept = 4 if kind == "access_key" else 2
        return value[:kept] + _redraw_text(key, kind, value[kept:])
    if kind == "secret":
        kept = re.match(r"[\w-]+\s*[=:]\s*[\"']?", value).end()
        return value[:kept] + _redraw_text(key, kind, value[kept:])
    kept = _LEADING_TITLES.match(value).end()
    return value[:kept] + _WHOLE_NAME.sub(lambda name: _name(key, name[0]), value[kept:])


def find_entities(text: str) -> Iterator[re.Match]:
    """All entities in order; only lines that can hold one are searched."""
    folded = text.casefold()
    signs = _ANY_SIGN if any(w in text for w in _SIGN_WORDS) or any(w in folded for w in _KEY_WORDS) else _SIGNS
    done = 0
    while sign := signs.search(text, done):
        start = max(done, text.rfind("\n", 0, sign.start()) + 1)
        end = text.find("\n", sign.end())
        done = len(text) if end < 0 else end
        yield from ENTITY.finditer(text, start, done)


def _with_mentions(text: str, entities: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """The entities and, between them, all further mentions of the names of their persons."""
    names = {n for kind, start, end in entities if kind == "person" for n in _WHOLE_NAME.findall(text, _LEADING_TITLES.match(text, start).end(), end)}
    if not names:
        return entities
    found, done = [], 0
    for entity in [*entities, ("end", len(text), len(text))]:
        for match in _WHOLE_NAME.finditer(text, done, entity[1]):
            if match[0] not in names:
                continue
            kind, start, end = found[-1] if found else ("", 0, 0)
            if kind == "person" and text[end : match.start()] in (" ", "-"):  # the names of one person
                found[-1] = (kind, start, match.end())
            else:
                found.append(("person", match.start(), match.end()))
        found.append(entity)
        done = entity[2]
    return found[:-1]


def replace_entities(text: str, key: bytes) -> tuple[str, list[tuple[str, int, int]]]:
    """The text with every entity replaced, and kind, start and end of each in the new text."""
    parts, found, done, at = [], [], 0, 0
    for kind, start, end in _with_mentions(text, [(m.lastgroup, m.start(), m.end()) for m in find_entities(text)]):
        new = surrogate(kind, text[start:end], key)
        at += start - done
        found.append((kind, at, at + len(new)))
        parts += [text[done:start], new]
        done, at = end, at + len(new)
    return "".join([*parts, text[done:]]) if found else text, found


def pseudonymize(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id, the text with surrogates, and ``entities`` (kind, start, end in the new text).

    A null text stays null and has no entities.  Repeated rows give repeated results; other
    columns are left out.
    """
    entity = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("text", T.StringType()), T.StructField("entities", T.ArrayType(entity))])
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    secret = hashlib.sha256(key.encode()).digest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            done = [(None, []) if t is None else replace_entities(t, secret) for t in batch.column("text").to_pylist()]
            spans = pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in found] for _, found in done], arrow)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([t for t, _ in done], pa.string()), spans], schema.names)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema).toDF(id_col, text_col, "entities")


def pseudonymize_text(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates in ``text_col``; all columns and rows stay."""
    place = docs.columns.index(text_col)
    secret = hashlib.sha256(key.encode()).digest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            texts = [None if t is None else replace_entities(t, secret)[0] for t in batch.column(place).to_pylist()]
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return docs.mapInArrow(run, docs.schema)


def pseudonymized_documents(spark, folder: str, key: str = "corpus") -> DataFrame:
    """Every document with its personal data replaced, and how many values of which kind there were."""
    done = pseudonymize(read(spark, folder, "documents"), key)
    return done.select("doc_id", "text", F.size("entities").cast("long").alias("n_entities"), "entities")
