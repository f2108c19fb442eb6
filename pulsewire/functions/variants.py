"""Reading fields of raw feed events held as ``VARIANT`` values.

A variant keeps the difference between an absent key and a JSON null and knows
each value's JSON type, which the feed rules depend on: an absent ``actor`` means
``unknown`` while ``"login": null`` stays null, and an id counts only as a digit
string or a JSON integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def field(v: Column, path: str) -> Column:
    """Sub-value at ``path``; SQL null when absent, a variant null for JSON null."""
    return F.try_variant_get(v, path, "variant")


def kind(v: Column) -> Column:
    """JSON type of a variant: ``OBJECT<...>``, ``ARRAY<...>``, ``STRING``, ``BIGINT``, ``VOID``..."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    """True when the variant holds a JSON object.

    Casting to a one-field struct succeeds exactly for objects and looks up a
    single key, so large payloads are never copied.
    """
    return F.try_variant_get(v, "$", "struct<id:variant>").isNotNull()


def is_present(v: Column, path: str) -> Column:
    """True when the key at ``path`` exists, even if its value is JSON null."""
    return field(v, path).isNotNull()


def is_json_null(v: Column, path: str) -> Column:
    """True when the key at ``path`` exists and holds JSON null."""
    return F.coalesce(F.is_variant_null(field(v, path)), F.lit(False))


def as_text(v: Column, path: str) -> Column:
    """Value at ``path`` as text: strings unquoted, numbers as written; null otherwise."""
    sub = field(v, path)
    k = kind(sub)
    scalar = (k == "STRING") | k.isin(*INTEGER_TYPES) | k.startswith("DECIMAL") | k.isin("DOUBLE", "FLOAT")
    return F.when(scalar, F.try_variant_get(sub, "$", "string"))


def as_plain_text(v: Column, path: str) -> Column:
    """Value at ``path`` as text for any scalar JSON type (booleans included); null when absent or null."""
    return F.try_variant_get(v, path, "string")


def id_number(v: Column, path: str = "$.id") -> Column:
    """The id as a 64-bit integer when it is a digit string or a JSON integer, else null."""
    sub = field(v, path)
    k = kind(sub)
    text = F.try_variant_get(sub, "$", "string")
    return (
        F.when((k == "STRING") & text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))
        .when(k.isin(*INTEGER_TYPES), F.try_variant_get(sub, "$", "bigint"))
    )


def nested_name(v: Column, obj: str, key: str, default: str) -> Column:
    """``obj.key`` as text; ``default`` when ``obj`` is absent, null, not an object or lacks ``key``.

    An explicit JSON null for ``key`` stays null.
    """
    sub = field(v, f"$.{obj}.{key}")
    return (
        F.when(sub.isNull(), F.lit(default))
        .when(F.is_variant_null(sub), F.lit(None).cast("string"))
        .otherwise(F.try_variant_get(sub, "$", "string"))
    )
