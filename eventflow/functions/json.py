"""JSON helpers over Spark's VARIANT type.

``from_json`` is too lenient for validation: it turns the number ``1`` into the
text ``"1"`` and accepts single quotes. Parsing once into a VARIANT and asking for
each field's JSON type keeps the checks exact and the work inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# VARIANT type names of JSON integers that fit in 64 bits.
INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


# Follows the text when it is parsed as the first element of an array.
_END = "end-of-text"


def parse(text: Column) -> Column:
    """Parse JSON text to VARIANT; NULL for invalid JSON or repeated keys.

    Spark's parser stops after the first value and ignores what follows. Parsing the
    text as an array element with a marker after it rejects such text.
    """
    parts = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]'))), "$", "array<variant>")

    def whole(p: Column) -> Column:
        ends = (F.size(p) == 2) & (F.try_variant_get(F.get(p, F.lit(1)), "$", "string") == _END)
        return F.when(ends, F.get(p, F.lit(0)))

    return F.element_at(F.transform(F.array(parts), whole), 1)


def with_parsed(df, text: str, name: str = "_v", keep=()):
    """``keep`` columns, the text column and its parsed VARIANT as ``name``, parsed once.

    The parse runs inside a one-element generator. Filters on anything derived from
    the VARIANT cannot be pushed below a generator, so the optimizer never inlines
    the parse into each predicate (which would parse the same text once per field).
    """
    one = once(F.col(text).alias("_t"), parse(F.col(text)).alias(name))
    return df.select(*keep, one).withColumnRenamed("_t", text)


def once(*columns: Column) -> Column:
    """Columns that are computed once per row, however often later filters and columns use them."""
    return F.inline(F.array(F.struct(*columns)))


def looks_like_object(text: Column) -> Column:
    """True when the text starts with '{' after JSON whitespace.

    Together with a successful parse this identifies a JSON object without
    computing the schema of the whole value.
    """
    return text.rlike(r"^[ \t\r\n]*\{")


def fields(v: Column, keys) -> Column:
    """The raw VARIANTs of several top-level keys as a struct, found in one pass over the object.

    Absent keys are NULL. Looking up each key by its path costs far more, above all when it is absent.
    """
    return F.try_variant_get(v, "$", f"struct<{', '.join(f'`{key}`: variant' for key in keys)}>")


def field(v: Column, key: str) -> Column:
    """The raw VARIANT of a top-level key; NULL when the key is absent."""
    return F.variant_get(v, f"$.{key}", "variant")


def kind(v: Column, key: str | None = None) -> Column:
    """JSON type of a value, or of its top-level key: STRING, BIGINT, VOID (null), ARRAY<...>, ...; NULL when absent."""
    return F.schema_of_variant(v if key is None else field(v, key))


def text(v: Column, key: str) -> Column:
    """A top-level key as text when it is a JSON string, else NULL."""
    return F.when(kind(v, key) == "STRING", F.try_variant_get(v, f"$.{key}", "string"))


def integer(v: Column, key: str) -> Column:
    """A top-level key as BIGINT when it is a JSON integer within 64 bits, else NULL."""
    return F.when(kind(v, key).isin(*INTEGER_KINDS), F.try_variant_get(v, f"$.{key}", "bigint"))


def path_text(v: Column, path: str) -> Column:
    """A nested value (JSON path) as text when it is a JSON string, else NULL."""
    return F.when(F.schema_of_variant(F.variant_get(v, path, "variant")) == "STRING",
                  F.try_variant_get(v, path, "string"))


def object_without(v: Column, keys) -> Column:
    """JSON text of the object's other keys, values unchanged ('{}' when none)."""
    as_map = F.try_variant_get(v, "$", "map<string,variant>")
    kept = F.map_filter(as_map, lambda k, _: ~k.isin(*keys))
    return F.to_json(kept)
