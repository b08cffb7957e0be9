"""Money parsing for payload values, exact to the cent.

Every parsed amount is carried as a pair: an exact decimal (``decimal(38,10)``)
and a double. The double only answers "is this a number at all" and "is it
finite"; the decimal gives the stored value, rounded half-even to cents.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from vendalake.functions import jsonpath as J

EXACT = "decimal(38,10)"
MONEY_MAX = Decimal("99999999.99")
# A cast alone also takes type suffixes such as "10f" or "49.90d".
PLAIN_NUMBER = r"^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity|nan))$"
GROUPED_THOUSANDS = r"^-?\d{1,3}(\.\d{3})+(,\d+)?\z"


def text_number(s: Column) -> tuple[Column, Column]:
    """(exact decimal, double) of numeric text; both NULL when it is not a number."""
    s = J.strip(s)
    s = F.when(s.rlike(PLAIN_NUMBER), s)
    return s.try_cast(EXACT), s.try_cast("double")


def node_number(x: Column, k: Column) -> tuple[Column, Column]:
    """(exact, double) of a JSON number or numeric string; NULL for anything else."""
    numeric = k.isin(J.NUMERIC_KINDS) | k.startswith("DECIMAL")
    s_dec, s_dbl = text_number(J.text(x))
    dec = F.when(numeric, F.try_variant_get(x, "$", EXACT)).when(k == "STRING", s_dec)
    dbl = F.when(numeric, F.try_variant_get(x, "$", "double")).when(k == "STRING", s_dbl)
    return dec, dbl


def brl_clean(s: Column, drop_nbsp: bool = True, thousands: bool = False) -> Column:
    """Brazilian price text to plain number text: drop ``R$`` and spaces, comma becomes point.

    By default ``R$ 1.234,56`` becomes ``1.234.56`` (not a number) and ``R$ 1.234``
    becomes ``1.234``, as the platforms' stored values have always been read.
    With ``thousands`` points that group thousands are dropped first: ``R$ 1.234,56``
    reads 1234.56 and ``1.234`` reads 1234, while ``49.90`` keeps its point.
    """
    if thousands:
        bare = F.regexp_replace(s, r"R\$|[ \x{a0}]", "")
        s = F.when(bare.rlike(GROUPED_THOUSANDS), F.replace(s, F.lit("."), F.lit(""))).otherwise(s)
    out = F.replace(s, F.lit("R$"), F.lit(""))
    out = F.replace(out, F.lit(" "), F.lit(""))
    if drop_nbsp:
        out = F.replace(out, F.lit(" "), F.lit(""))
    return F.replace(out, F.lit(","), F.lit("."))


def cents(dec: Column) -> Column:
    """Round half-even to cents (still exact)."""
    return F.bround(dec, 2)


def fits(dec: Column, dbl: Column) -> Column:
    """True unless a parsed number is not finite or overflows DECIMAL(10,2) after rounding."""
    bad = dbl.isNotNull() & (
        F.isnan(dbl)
        | (F.abs(dbl) == F.lit(float("inf")))
        | dec.isNull()
        | (F.abs(cents(dec)) > F.lit(MONEY_MAX))
    )
    return ~F.coalesce(bad, F.lit(False))


def to_money(dec: Column) -> Column:
    """Stored money: half-even cents as DECIMAL(10,2); NULL when it does not fit."""
    r = cents(dec)
    return F.when(F.abs(r) <= F.lit(MONEY_MAX), r.cast("decimal(10,2)"))
