"""JSON expressions over text columns.

A document is parsed once per row into a VARIANT (``try_parse_json``), so invalid
text becomes NULL instead of failing; typed values are read from the variant.
Fragments that must stay JSON text are cut from the original text with
``get_json_object``, which writes compact JSON and keeps member order.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

JSON_SPACE = " \t\n\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: Stands before numbers while a text is cut; from Unicode's private use area.
NUMBER_MARK = "\ue000"
#: The next number outside strings, with what lies before it.
NEXT_NUMBER = r'''\G((?:[^"\-0-9]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+\-]*+)'''


def allow_repeated_names(spark: SparkSession) -> None:
    """Let a JSON object name a member twice (the last one counts), as the standard does. Jobs call
    this, since the parser takes it from the session."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse(c: Column | str) -> Column:
    """Parse JSON text to a VARIANT; NULL for NULL or invalid text.

    The parser stops after the first value and would ignore what follows. Inside an array, and with an
    element of our own behind it, the text is one value only if that element comes second and last."""
    both = F.try_parse_json(F.concat(F.lit("["), _col(c), F.lit(',"~end"]')))
    alone = (F.try_variant_get(both, "$[1]", "string") == "~end") & F.try_variant_get(both, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(both, "$[0]", "variant"))


def json_kind(text: Column | str, parsed: Column | None = None) -> Column:
    """Top-level kind of a JSON text: OBJECT, ARRAY, VARCHAR, DOUBLE, BOOLEAN or NULL
    (JSON null) for valid JSON, INVALID for other text, SQL NULL for NULL.

    Valid JSON is recognised by its first significant character, so the parsed
    structure is never walked."""
    t = _col(text)
    v = parse(t) if parsed is None else parsed
    first = F.substring(F.ltrim(t, F.lit(JSON_SPACE)), 1, 1)
    kind = (F.when(first == "{", "OBJECT").when(first == "[", "ARRAY").when(first == '"', "VARCHAR")
            .when(first.isin("t", "f"), "BOOLEAN").when(first == "n", "NULL").otherwise("DOUBLE"))
    return F.when(t.isNull(), F.lit(None).cast("string")).when(v.isNull(), F.lit("INVALID")).otherwise(kind)


def is_object(text: Column | str, parsed: Column | None = None) -> Column:
    """True when the text is valid JSON whose top level is an object."""
    return F.coalesce(json_kind(text, parsed) == F.lit("OBJECT"), F.lit(False))


def json_string(parsed: Column, path: str) -> Column:
    """Text at a path of a parsed document (a number is given as its text)."""
    return F.try_variant_get(parsed, path, "string")


def json_typed(parsed: Column, path: str, type_name: str) -> Column:
    """Value at a path cast to a type; a quoted number converts, anything that does
    not convert gives NULL."""
    return F.try_variant_get(parsed, path, type_name)


def json_cut(text: Column | str, path: str) -> Column:
    """The first value at a path as compact JSON text, a text without its quotes.

    Numbers are turned into marked strings while the value is cut, since the path reader writes them anew."""
    marked = F.regexp_replace(_col(text), F.lit(NEXT_NUMBER), F.lit(f'$1"{NUMBER_MARK}$2"'))
    cut = F.regexp_replace(F.get_json_object(marked, path), f'"{NUMBER_MARK}([^"]*)"', "$1")
    return F.replace(cut, F.lit(NUMBER_MARK), F.lit(""))


def json_fragment(text: Column | str, parsed: Column, path: str, cut: Column | None = None) -> Column:
    """The value at a path, still as compact JSON text: numbers as they were written, text in quotes, and
    ``null`` for a JSON null. NULL if there is no such value. Where an object names a member twice, the last one
    counts, as it does in the parsed document; its numbers may then be written anew.

    The cut text is needed twice. Give a column that holds ``json_cut`` of the same text and path, so that it is cut once."""
    value = F.try_variant_get(parsed, path, "variant")
    written = json_cut(text, path) if cut is None else cut
    same = F.to_json(F.try_parse_json(written)).eqNullSafe(F.to_json(value))
    return (F.when(value.isNull(), F.lit(None).cast("string")).when(F.is_variant_null(value), "null")
            .when(F.schema_of_variant(value) == "STRING", F.to_json(value)).when(same, written).otherwise(F.to_json(value)))


def json_array_items(parsed: Column, path: str) -> Column:
    """The array at a path as ARRAY<VARIANT>; NULL when the value is not an array."""
    return F.try_variant_get(parsed, path, "array<variant>")
