"""Column expressions that decode a weather reply body.

A body is parsed once into a VARIANT with ``try_parse_json``; every field is
then read from that value with an explicit JSON type check, so a number sent
as text, a fractional ``dt`` or a misplaced array gives NULL instead of being
coerced.  All expressions are JVM built-ins.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# A body counts as empty when it is NULL or, after surrounding whitespace,
# is nothing, {} or [] with only whitespace inside, null, false, "" or a
# zero number such as 0, -0, 0.0 or 0e5.
EMPTY_BODY = r'^\s*(null|false|-?0(\.0+)?([eE][+-]?\d+)?|""|\{\s*\}|\[\s*\])?\s*$'

# schema_of_variant names of JSON numbers: integers report BIGINT (or a
# DECIMAL with scale 0 when too large), other numbers DECIMAL or DOUBLE.
_NUMBER_KINDS = r"^(BIGINT|INT|SMALLINT|TINYINT|FLOAT|DOUBLE|DECIMAL\()"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_empty_body(body: Column | str) -> Column:
    """True when the body is NULL or one of the empty JSON forms."""
    b = _col(body)
    return b.isNull() | b.rlike(EMPTY_BODY)


def json_decode(body: Column | str) -> Column:
    """Parse the body into a VARIANT; NULL when it is not one valid JSON document.

    Of a repeated key the last value counts, if the query is built within
    ``repeated_keys``.  The parser ignores what follows a document, so the body is
    read as the first of two array elements: more text after it breaks the array or
    makes it longer.  The array is bound to a name, so that it is parsed only once.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), _col(body), F.lit(",0]")))

    def first_of_two(v: Column) -> Column:
        part = lambda i: F.try_variant_get(v, f"$[{i}]", "variant")
        return F.when(part(1).isNotNull() & part(2).isNull(), part(0))

    return F.get(F.transform(F.array(pair), first_of_two), F.lit(0))


@contextmanager
def repeated_keys(spark: SparkSession) -> Iterator[None]:
    """Let JSON documents parsed by queries built within repeat a key.

    Spark notes this when a query is built, so the session gets its own setting back.
    """
    name = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def is_json_object(body: Column | str, decoded: Column | str) -> Column:
    """True when the body is valid JSON whose top level is an object."""
    return _col(decoded).isNotNull() & _col(body).rlike(r"^[ \t\r\n]*\{")


def _kind(decoded: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(decoded, path, "variant"))


def nested_field(decoded: Column | str, path: str, json_kind: str) -> Column:
    """Read ``path`` (a JSON path such as ``$.main.temp``) from a VARIANT.

    ``json_kind`` is ``"number"`` (as DOUBLE), ``"integer"`` (as BIGINT),
    ``"string"`` or ``"array"`` (of VARIANT); a value of any other JSON type, or
    none, gives NULL.
    """
    v = _col(decoded)
    if json_kind == "array":
        return F.try_variant_get(v, path, "array<variant>")
    kind = _kind(v, path)
    if json_kind == "number":
        ok, target = kind.rlike(_NUMBER_KINDS), "double"
    elif json_kind == "integer":
        ok, target = kind == F.lit("BIGINT"), "bigint"
    elif json_kind == "string":
        ok, target = kind == F.lit("STRING"), "string"
    else:
        raise ValueError(f"unknown JSON kind {json_kind!r}")
    return F.when(ok, F.try_variant_get(v, path, target))


def json_array_size(decoded: Column | str, path: str) -> Column:
    """Length of the JSON array at ``path``; NULL when absent or not an array."""
    return F.size(F.try_variant_get(_col(decoded), path, "array<variant>"))


def first_condition(decoded: Column | str) -> Column:
    """Description of the first element of ``weather``; later ones are ignored.

    An empty or absent array, or a first element without a string
    description, gives NULL, never an error.
    """
    return nested_field(decoded, "$.weather[0].description", "string")


def kelvin_to_celsius(kelvin: Column | str) -> Column:
    """Kelvin to Celsius in double precision, unrounded (300 K -> 26.850000000000023)."""
    return _col(kelvin).cast("double") - F.lit(273.15).cast("double")
