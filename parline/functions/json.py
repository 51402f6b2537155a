"""Column helpers over JSON payloads held as Spark variants.

Payloads arrive as text. They are parsed once with ``try_parse_json`` (invalid
JSON becomes NULL instead of failing the job) and then read with
``try_variant_get``, which works on the binary variant without re-parsing.
Every helper returns a native Column, so all of it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# schema_of_variant names for JSON numbers; DECIMAL(p,s) is matched by prefix.
_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def parse(text: Column | str) -> Column:
    """Parse JSON text into a variant; NULL when the text is not valid JSON."""
    return F.try_parse_json(F.col(text) if isinstance(text, str) else text)


def parse_document(text: Column | str) -> Column:
    """Parse text that must be exactly one JSON value; NULL otherwise.

    The parser stops after the first value, so the text is parsed as the first
    of two elements: anything that follows it breaks the count or the marker."""
    body = F.col(text) if isinstance(text, str) else text
    both = parse(F.concat(F.lit("["), body, F.lit(',"end-of-body"]')))
    pair = F.filter(F.array(both), lambda b: node(b, "$[2]").isNull() & F.coalesce(text_at_end(b) == "end-of-body", F.lit(False)))
    return F.try_element_at(F.transform(pair, lambda b: node(b, "$[0]")), F.lit(1))


def text_at_end(pair: Column) -> Column:
    """Text of the second element of an array."""
    return F.try_variant_get(pair, "$[1]", "string")


def with_document(df: DataFrame, text: str, name: str = "v") -> DataFrame:
    """Like :func:`with_parsed`, but NULL unless the text is exactly one JSON value."""
    return df.select("*", F.explode(F.array(parse_document(text))).alias(name))


def with_parsed(df: DataFrame, text: str, name: str = "v") -> DataFrame:
    """Add the parsed document of column ``text`` as variant column ``name``.

    The variant is produced by a one-element generator. The optimizer does
    not push filters on generator output below the generator, so a filter on
    a payload field (a row kind, a join key) reads the variant parsed once per
    row instead of inlining one parse per referenced field into the scan."""
    return df.select("*", F.explode(F.array(parse(text))).alias(name))


def node(v: Column, path: str = "$") -> Column:
    """The JSON value at ``path`` as a variant. A key that holds JSON null is
    a non-NULL variant, so ``node(..).isNotNull()`` tests key existence."""
    return v if path == "$" else F.try_variant_get(v, path, "variant")


def fields(v: Column, path: str, dtype: str) -> Column:
    """Many fields below ``path`` in one walk, as a struct or array of structs.

    Each field equals what :func:`text` (for ``string``) or :func:`node` (for
    ``variant``) reads, except that JSON null is NULL for text alone. What does
    not fit the type (an object where a list is expected) is NULL."""
    return F.try_variant_get(v, path, dtype)


def has(v: Column, path: str) -> Column:
    """True when the key at ``path`` exists, even if it holds JSON null. The
    value is not copied, however large it is."""
    parent, _, key = path.rpartition(".")
    return F.coalesce(F.map_contains_key(F.try_variant_get(v, parent, "map<string,array<boolean>>"), key), F.lit(False))


def text(v: Column, path: str = "$") -> Column:
    """Text at ``path``: strings as they are, numbers and booleans printed,
    objects and arrays as JSON text, JSON null and missing keys as NULL."""
    return F.try_variant_get(v, path, "string")


def kind(v: Column) -> Column:
    """JSON type of a variant: object, array, string, number, boolean or null."""
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .when(s == "STRING", "string")
        .when(s.isin(*_NUMBER_TYPES) | s.startswith("DECIMAL"), "number")
        .when(s == "BOOLEAN", "boolean")
        .when(s == "VOID", "null")
        .otherwise("other")
    )


def is_number(v: Column) -> Column:
    s = F.schema_of_variant(v)
    return s.isin(*_NUMBER_TYPES) | s.startswith("DECIMAL")


def is_array(v: Column) -> Column:
    return F.schema_of_variant(v).startswith("ARRAY")


def is_object(v: Column) -> Column:
    """Whether a value is an object. Its schema, which takes a walk through
    all of it, is not worked out for that."""
    return F.try_variant_get(v, "$", "struct<_:boolean>").isNotNull()


def is_string(v: Column) -> Column:
    return F.schema_of_variant(v) == "STRING"


def number(v: Column, path: str, dtype: str = "bigint") -> Column:
    """A JSON number, or an Extended JSON ``{"$numberInt": "70"}`` wrapper.
    Anything else (a string, a bare object, a missing key) is NULL."""
    x = node(v, path)
    plain = F.when(is_number(x), F.try_variant_get(x, "$", dtype))
    wrapped = text(v, path + ".$numberInt").try_cast(dtype)
    return F.coalesce(wrapped, plain)


def array(v: Column, path: str = "$") -> Column:
    """The JSON array at ``path`` as ``array<variant>``; NULL unless an array."""
    return F.try_variant_get(v, path, "array<variant>")


def array_len(v: Column, path: str = "$") -> Column:
    """Length of the JSON array at ``path``; NULL unless an array."""
    return F.array_size(array(v, path))


def to_json(v: Column) -> Column:
    """Compact JSON text of a variant."""
    return F.to_json(v)
