"""Reading the JSON objects that language and vision models answer with.

Model answers are noisy: code fences, leading prose, cut-off objects, missing keys and numbers
written as strings. The JSON object of an answer is its text from the first ``{`` to the last
``}``; it counts only when that span parses as JSON. Field readers check the JSON type of a
value instead of coercing it, so ``"4"``, ``4`` and ``4.0`` can be told apart from garbage.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A number written as a string; a cast alone would also read a suffix like that of "4d".
_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"


def json_span(text) -> Column:
    """The text from the first ``{`` to the last ``}`` inclusive, or NULL without one."""
    text = F.col(text) if isinstance(text, str) else text
    span = F.regexp_extract(text, r"(?s)(\{.*\})", 1)
    return F.when(span != "", span)


def _once(df, name: str, value: Column):
    """Add a column that is computed once per row.

    It comes from a one-element generator. A generator output is a column, not an alias, so the
    optimizer cannot copy the expression into every filter or projection that reads it.
    """
    return df.select("*", F.inline_outer(F.array(F.struct(value.alias(name)))))


def with_parsed_object(df, text: str, span_name: str = "_span", variant_name: str = "_v"):
    """Add the JSON span of ``text`` and its variant, NULL unless the whole span is one JSON object.

    The parser stops after the first value, so text behind it would pass unseen. As the only element
    of an array and as the value of a key, the span must end where the object does. Hence each answer
    is parsed twice, however many of its fields are read.
    """
    spanned = _once(df, span_name, json_span(F.col(text)))
    listed = _once(spanned, "_listed", F.try_parse_json(F.concat(F.lit("["), F.col(span_name), F.lit("]"))))
    alone = F.try_variant_get("_listed", "$[1]", "variant").isNull() & F.col("_listed").isNotNull()
    keyed = F.try_parse_json(F.concat(F.lit('{"k":'), F.col(span_name), F.lit("}")))
    return _once(listed, variant_name, F.when(alone, F.try_variant_get(keyed, "$.k", "variant"))).drop("_listed")


def _field(v: Column, key: str) -> Column:
    return F.try_variant_get(v, f"$.{key}", "variant")


def json_type(v: Column, key: str) -> Column:
    """The JSON type name of a key's value (STRING, BIGINT, ARRAY<...>, VOID for null...)."""
    return F.schema_of_variant(_field(v, key))


def string_field(v: Column, key: str) -> Column:
    """A JSON string value; NULL when missing or of another type."""
    return F.when(json_type(v, key) == "STRING", F.try_variant_get(v, f"$.{key}", "string"))


def number_field(v: Column, key: str) -> Column:
    """A JSON number or numeric string, as double; NULL otherwise."""
    kind = json_type(v, key)
    text = F.try_variant_get(v, f"$.{key}", "string")
    return (
        F.when(kind.rlike(_NUMERIC_TYPES), F.try_variant_get(v, f"$.{key}", "double"))
        .when((kind == "STRING") & text.rlike(_NUMBER), text.try_cast("double"))
    )


def integral_field(v: Column, key: str, low: int | None = None, high: int | None = None) -> Column:
    """An integral JSON number or numeric string as integer, optionally within ``[low, high]``."""
    d = number_field(v, key)
    ok = d.isNotNull() & (d == F.floor(d)) & (F.abs(d) < F.lit(2.0 ** 31))
    if low is not None:
        ok = ok & (d >= low)
    if high is not None:
        ok = ok & (d <= high)
    return F.when(ok, d.cast("int"))


def boolean_field(v: Column, key: str) -> Column:
    """A JSON boolean; NULL for anything else."""
    return F.when(json_type(v, key) == "BOOLEAN", F.try_variant_get(v, f"$.{key}", "boolean"))


def string_array_field(v: Column, key: str) -> Column:
    """A JSON array whose elements are all strings (an empty array counts); NULL for anything else."""
    kind = json_type(v, key)
    values = F.try_variant_get(v, f"$.{key}", "array<string>")
    return F.when(kind.isin("ARRAY<STRING>", "ARRAY<VOID>") & ~F.exists(values, lambda x: x.isNull()), values)


def array_json_field(v: Column, key: str) -> Column:
    """A JSON array value as compact JSON text; NULL when missing or not an array."""
    kind = json_type(v, key)
    return F.when(kind.startswith("ARRAY"), F.to_json(_field(v, key)))


def latest_replies(replies, task: str, key: str = "subject_id"):
    """The newest usable reply per subject of one task.

    Among replies with text, the latest ``requested_at`` wins, then the highest ``reply_id``.
    This is a partial aggregation (``max`` of a struct), so a subject with many retries never
    gathers all its rows in one place.
    """
    usable = replies.filter((F.col("task") == task) & F.col("raw_text").isNotNull() & F.col(key).isNotNull())
    best = F.max(F.struct("requested_at", "reply_id", "raw_text")).alias("_best")
    return usable.groupBy(key).agg(best).select(key, F.col("_best.raw_text").alias("raw_text"))
