"""Scalar column expressions: labels, exact half-up rounding, ranks and money formatting.

Everything here is a native Spark expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Loyalty tiers in priority order; anything else (including NULL) ranks after them.
TIER_RANKS = {"Diamond": 1, "Gold": 2, "Silver": 3}
#: Ticket urgency levels, most urgent highest; anything else (including NULL) is 1.
URGENCY_RANKS = {"critica": 4, "alta": 3, "media": 2}
#: Status of a CX action, pending first.
STATUS_RANKS = {"pendente": 1, "in_progress": 2, "resolvido": 3}


def col_of(c) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def route_label(origin="origin", destination="destination") -> Column:
    """``origin → destination``; NULL if either side is NULL."""
    return F.concat(col_of(origin), F.lit(" → "), col_of(destination))


def ordinal_rank(c, ranks: dict, default: int) -> Column:
    """Map exact values to ranks; unknown values and NULL take ``default``."""
    c = col_of(c)
    expr = None
    for value, rank in ranks.items():
        expr = (F.when(c == value, F.lit(rank)) if expr is None else expr.when(c == value, F.lit(rank)))
    return expr.otherwise(F.lit(default))


def floor_div(a: Column, b: Column) -> Column:
    """Exact integer division rounding toward minus infinity, for non-negative ``a`` and positive ``b``."""
    return F.call_function("div", a.cast("long"), b.cast("long"))


def ratio_half_up(num, den, places: int = 1, scale: int = 1) -> Column:
    """``scale * num / den`` rounded half away from zero to ``places`` decimals, as a double.

    ``num`` and ``den`` are integer-valued. The rounding is done in exact integer arithmetic,
    so ties such as 12.25 always round up, whatever the size of the counts. NULL when
    ``den`` is 0 or NULL.
    """
    num = col_of(num).cast("long")
    den = col_of(den).cast("long")
    factor = 2 * scale * (10 ** places)
    q = floor_div(F.abs(num) * F.lit(factor) + den, den * F.lit(2))
    value = F.signum(num) * q / F.lit(10 ** places)
    return F.when(den > 0, value.cast("double"))


def mean_half_up_decimal(total, count, places: int = 2) -> Column:
    """Mean of a DECIMAL(18,2) sum over a count, rounded half away from zero, as DECIMAL(18,2)."""
    cents = (col_of(total) * F.lit(100)).cast("long")
    count = col_of(count).cast("long")
    q = floor_div(F.abs(cents) * F.lit(2) + count, count * F.lit(2))
    value = (F.signum(cents).cast("long") * q).cast("decimal(20,0)") / F.lit(100)
    return F.when(count > 0, value.cast(f"decimal(18,{places})"))


def format_brl(c) -> Column:
    """Money as Brazilian text, e.g. ``R$ 1.234,50``; NULL stays NULL."""
    text = F.format_number(F.round(col_of(c).cast("decimal(20,2)"), 2), 2)
    return F.concat(F.lit("R$ "), F.translate(text, ",.", ".,"))


def is_blank(c) -> Column:
    """True when the text is NULL or has no character other than white space (Unicode aware)."""
    c = col_of(c)
    return c.isNull() | ~c.rlike(r"(?U)\S")


# E-mail address: a run of ASCII letters, digits and . _ % + - then @ and a domain ending in a letter.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]*[A-Za-z]"
# Brazilian tax id (CPF): ddd.ddd.ddd-dd not touching other digits.
CPF_PATTERN = r"(?<![0-9])[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}(?![0-9])"


def mask_personal_data(c) -> Column:
    """Replace e-mail addresses by ``[email]`` and tax ids by ``[cpf]``."""
    masked = F.regexp_replace(col_of(c), EMAIL_PATTERN, "[email]")
    return F.regexp_replace(masked, CPF_PATTERN, "[cpf]")


# Portuguese weekday names, Sunday first (Spark's dayofweek numbers Sunday as 1).
WEEKDAYS_PT = ["domingo", "segunda", "terça", "quarta", "quinta", "sexta", "sábado"]


def time_parts(c, prefix: str) -> dict[str, Column]:
    """Hour, weekday (1 = Sunday), month start and Portuguese weekday name of a timestamp column."""
    c = col_of(c)
    dow = F.dayofweek(c)
    return {
        f"{prefix}_hour": F.hour(c).cast("int"),
        f"{prefix}_dow": dow.cast("int"),
        f"{prefix}_month": F.trunc(F.to_date(c), "month"),
        f"{prefix}_weekday": F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS_PT]), dow),
    }
