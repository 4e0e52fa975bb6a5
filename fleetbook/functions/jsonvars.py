"""Parsing and inspecting the free-form JSON variables columns.

Variables are parsed into Spark's VARIANT type, which keeps JSON values with
their types (numbers stay numbers, nested values stay nested). Spark's parser
rejects NaN, comments, single quotes and trailing commas, but ignores text
after the first complete value; ``json_value`` closes that gap by parsing the
text with a hash of itself behind it, as an array of two. The hash comes second
only if the text is exactly one JSON value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetbook.functions.text import is_blank

FACT_KEY = "inventory_hostname"

# Parse states of a variables text.
ABSENT, VALUE, MALFORMED = "absent", "value", "malformed"
BLANK, OBJECT, NOT_OBJECT = "blank", "object", "not_object"


def json_value(text: Column) -> Column:
    """The text parsed as exactly one JSON value (VARIANT), or null if invalid."""
    mark = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(pair, "$[1]", "bigint") == mark, F.try_variant_get(pair, "$[0]", "variant"))


def variant_kind(v: Column) -> Column:
    """JSON type of a VARIANT: object, array, string, number, boolean or null."""
    schema = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None))
            .when(schema.startswith("OBJECT"), "object")
            .when(schema.startswith("ARRAY"), "array")
            .when(schema == "STRING", "string")
            .when(schema == "BOOLEAN", "boolean")
            .when(schema == "VOID", "null")
            .otherwise("number"))


def group_state(text: Column, parsed: Column) -> Column:
    """absent / value / malformed for group variables (any JSON value is fine)."""
    return (F.when(is_blank(text), ABSENT)
            .when(parsed.isNull(), MALFORMED)
            .otherwise(VALUE))


def host_state(text: Column, parsed: Column) -> Column:
    """blank / object / not_object / malformed for host variables."""
    return (F.when(is_blank(text), BLANK)
            .when(parsed.isNull(), MALFORMED)
            .when(variant_kind(parsed) == "object", OBJECT)
            .otherwise(NOT_OBJECT))


def as_object_map(parsed: Column) -> Column:
    """An object VARIANT as map<string, variant>."""
    return parsed.cast("map<string,variant>")


def with_fact(obj_map: Column, fact_key: str, value: Column) -> Column:
    """Set ``fact_key`` in a map<string, variant> to a text value (null -> JSON null).

    The key is removed first because map_concat rejects repeated keys.
    """
    kept = F.map_filter(obj_map, lambda k, v: k != F.lit(fact_key))
    fact = F.coalesce(value.cast("variant"), F.parse_json(F.lit("null")))
    return F.map_concat(kept, F.create_map(F.lit(fact_key), fact))


def object_json(obj_map: Column) -> Column:
    """JSON text of a map<string, variant> with keys sorted at every level."""
    return F.to_json(F.to_variant_object(obj_map))


# Doubles print as 1.0 or 1.0E7, whole numbers and decimals as 1 or 10000000.
_DOUBLES = r"[0-9]\.0(?![0-9])|[0-9]E"
_TOKENS = r'"[^"]*+"|-?[0-9][-+0-9.E]*+|[^-"0-9]++'


def _plain_number(number: Column) -> Column:
    """A JSON number written out without an exponent and without zeros at the end."""
    whole = F.regexp_extract(number, "^-?([0-9]+)", 1)
    part = F.regexp_extract(number, r"\.([0-9]*?)0*(?:E|$)", 1)
    power = F.coalesce(F.regexp_extract(number, "E(-?[0-9]+)$", 1).try_cast("int"), F.lit(0))
    digits, place = F.concat(whole, part), F.length(whole) + power
    plain = (F.when(place <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -place), digits))
             .when(place >= F.length(digits), F.rpad(digits, place, "0"))
             .otherwise(F.concat(F.substr(digits, F.lit(1), place), F.lit("."), F.substr(digits, place + 1))))
    return F.when(digits.rlike("^0*$"), "0").otherwise(F.concat(F.regexp_extract(number, "^-?", 0), plain))


def canonical_json(text: Column) -> Column:
    """A form of printed VARIANT text under which equal JSON values coincide.

    Numbers compare by value at any depth (1e0 and 1.0 equal 1), whole numbers exactly. Keys are
    sorted already. Only text that may hold a double is cut into strings, numbers and the rest.
    """
    # Control characters are escaped in printed text, so they can stand for escapes.
    simple = F.replace(F.replace(text, F.lit("\\\\"), F.lit("\u0001")), F.lit('\\"'), F.lit("\u0002"))
    tokens = F.transform(F.regexp_extract_all(simple, F.lit(_TOKENS), F.lit(0)),
                         lambda t: F.when(t.rlike("^-?[0-9]"), _plain_number(t)).otherwise(t))
    whole = F.replace(F.replace(F.array_join(tokens, ""), F.lit("\u0001"), F.lit("\\\\")), F.lit("\u0002"), F.lit('\\"'))
    return F.when(text.rlike(_DOUBLES), whole).otherwise(text)


def canonical_value(v: Column) -> Column:
    """A text form under which equal parsed JSON values coincide (see ``canonical_json``)."""
    return canonical_json(F.to_json(v))
