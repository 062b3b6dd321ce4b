"""JSON and number text written the way the stored tables expect.

Stored coordinates and several keys are text produced by Python's ``repr`` of
floats (shortest round-trip digits, positional between 1e-4 and 1e16) with
``", "`` between list items. Spark prints doubles with Java's rules
(``1.0E-4``), so these helpers rewrite Spark's text inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCI = r"^(-?)(\d)\.(\d+)E(-?\d+)$"


def float_text(col: Column | str) -> Column:
    """Python ``repr`` of a double, as a JVM expression (no UDF)."""
    c = F.col(col) if isinstance(col, str) else col
    s = c.cast("string")
    sign = F.regexp_extract(s, _SCI, 1)
    lead = F.regexp_extract(s, _SCI, 2)
    frac = F.regexp_replace(F.regexp_extract(s, _SCI, 3), "0+$", "")
    exp = F.regexp_extract(s, _SCI, 4).cast("int")
    digits = F.concat(lead, frac)
    ndig = F.length(digits)
    neg_pos = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    big_pos = F.when(
        ndig <= exp + 1,
        F.concat(sign, digits, F.repeat(F.lit("0"), exp + 1 - ndig), F.lit(".0")),
    ).otherwise(
        F.concat(sign, F.substring(digits, 1, exp + 1), F.lit("."), F.substring(digits, exp + 2, 1 << 20))
    )
    sci = F.concat(
        sign,
        lead,
        F.when(F.length(frac) > 0, F.concat(F.lit("."), frac)).otherwise(F.lit("")),
        F.lit("e"),
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.abs(exp).cast("string"), 2, "0"),
    )
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(c), F.lit("nan"))
        .when(c == float("inf"), F.lit("inf"))
        .when(c == float("-inf"), F.lit("-inf"))
        .when(~s.contains("E"), s)
        .when((exp >= -4) & (exp < 0), neg_pos)
        .when((exp >= 0) & (exp < 16), big_pos)
        .otherwise(sci)
    )


def coords_text(*cols: Column | str) -> Column:
    """``[a, b]`` with ``", "`` spacing and Python float digits."""
    parts = [float_text(c) for c in cols]
    return F.concat(F.lit("["), F.concat_ws(", ", *parts), F.lit("]"))


def last_of_each(keys: Column, values: Column) -> Column:
    """A map in which a repeated key stands at its first place with its last value."""
    distinct = F.array_distinct(keys)
    last = F.transform(distinct, lambda key: F.element_at(values, (F.size(keys) - F.array_position(F.reverse(keys), key) + 1).cast("int")))
    return F.when(F.size(distinct) == F.size(keys), F.map_from_arrays(keys, values)).otherwise(F.map_from_arrays(distinct, last))


def with_json_text_map(df: DataFrame, source: str, out: str) -> DataFrame:
    """Add ``out`` = :func:`json_text_map` of column ``source``, parsing each text only twice.

    The two parses are staged as columns of their own so the optimizer keeps
    them as single evaluations instead of repeating them wherever they are used.
    """
    staged = df.withColumn("_json_raw", F.from_json(F.col(source), "map<string,string>")).withColumn(
        "_json_typed", F.from_json(F.col(source), "map<string,variant>")
    )
    texts = F.zip_with(
        F.map_values("_json_raw"),
        F.map_values("_json_typed"),
        lambda r, t: F.when(r.isNull(), F.lit("null"))
        .when(F.schema_of_variant(t) == "STRING", F.to_json(t))
        .otherwise(r),
    )
    value = F.when(F.col("_json_raw").isNotNull() & F.col("_json_typed").isNotNull(),
                   last_of_each(F.map_keys("_json_raw"), texts))
    return staged.withColumn(out, value).drop("_json_raw", "_json_typed")


def parse_object(col: Column | str) -> Column:
    """Parse JSON text into an ordered ``map<string, variant>``; NULL unless it is an object."""
    c = F.col(col) if isinstance(col, str) else col
    return F.from_json(c, "map<string,variant>")


def json_text_map(col: Column | str) -> Column:
    """Parse a JSON object into ``map<string, string>`` of compact JSON value texts, in payload order.

    Spark keeps nested objects and numbers as their original compact text when
    the value type is string; a second parse as variant tells which values
    were JSON strings, and only those are re-quoted. NULL unless an object.
    """
    c = F.col(col) if isinstance(col, str) else col
    raw = F.from_json(c, "map<string,string>")
    typed = F.from_json(c, "map<string,variant>")
    texts = F.zip_with(
        F.map_values(raw),
        F.map_values(typed),
        lambda r, t: F.when(r.isNull(), F.lit("null"))
        .when(F.schema_of_variant(t) == "STRING", F.to_json(t))
        .otherwise(r),
    )
    return F.when(raw.isNotNull() & typed.isNotNull(), last_of_each(F.map_keys(raw), texts))


def json_to_text(j: Column) -> Column:
    """Text of one compact JSON value: strings unquoted, JSON null as NULL, others unchanged."""
    return (
        F.when(j.isNull() | (j == F.lit("null")), F.lit(None).cast("string"))
        .when(j.startswith('"'), F.variant_get(F.parse_json(j), "$", "string"))
        .otherwise(j)
    )


def json_map_to_text(m: Column) -> Column:
    """Apply :func:`json_to_text` to every value of a map of JSON texts."""
    return F.transform_values(m, lambda k, v: json_to_text(v))
