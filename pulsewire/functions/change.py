"""The signed one-decimal percentage shown for trending repositories.

``x = (recent - prior) / prior * 100`` is computed in double precision, then
rounded to one decimal on the exact binary value of ``x``, ties to even, and
printed with a sign and a ``%``; no prior activity prints ``new``.

Spark's ``round`` rounds half up on a decimal rendering and ``bround`` rounds
the rendered digits, so neither matches rounding the exact binary value.  Here
``10 * |x|`` is split into its nearest double ``h`` and the exact error ``e``
(a two-sum with the exact parts ``8|x|`` and ``2|x|``).  Only when ``h`` lies
exactly on a half does the sign of ``e`` decide; otherwise ``rint(h)`` is the
correctly rounded number of tenths.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_change(recent: Column, prior: Column) -> Column:
    """Change text: ``new`` when ``prior`` is 0, else e.g. ``+200.0%`` or ``-0.0%``."""
    x = F.try_divide(recent.cast("double") - prior.cast("double"), prior.cast("double")) * F.lit(100.0)
    a = F.abs(x)
    big = a * F.lit(8.0)
    small = a * F.lit(2.0)
    h = big + small
    err = small - (h - big)
    on_half = (h - F.floor(h)) == F.lit(0.5)
    tenths = (
        F.when(on_half & (err > 0), F.ceil(h))
        .when(on_half & (err < 0), F.floor(h))
        .otherwise(F.rint(h))
    ).cast("decimal(38,0)")
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit("+"))
    text = F.concat(
        sign,
        F.floor(tenths / F.lit(10)).cast("string"),
        F.lit("."),
        F.pmod(tenths, F.lit(10)).cast("int").cast("string"),
        F.lit("%"),
    )
    return F.when(prior == 0, F.lit("new")).otherwise(text)
