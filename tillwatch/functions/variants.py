"""Helpers for parsing JSON objects with an unknown schema as Spark variants."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.columns import ColumnOrName, as_column

# Maps each non-numeric variant type to its JSON type.
_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


def parse_json_object_strict(text: ColumnOrName) -> Column:
    """Parse exactly one valid JSON object with no duplicate keys at any depth into a variant; otherwise return null.

    Spark's parser stops after the first value and ignores trailing content. To detect it, the text is parsed as the
    first element of an array whose second element must equal a sentinel: the text's own MD5 digest, which the text
    cannot contain. Parser limits still apply: nesting 1,000 levels deep or a number over 1,000 digits returns null.
    """
    text = as_column(text)
    sentinel = F.md5(text)
    wrapped = F.try_parse_json(
        F.concat(
            F.lit("["), F.try_validate_utf8(text), F.lit(',"'), sentinel, F.lit('"]')
        )
    )

    def unwrap(parsed: Column) -> Column:
        return F.when(
            F.try_variant_get(parsed, "$[1]", "string") == sentinel,
            F.variant_get(parsed, "$[0]", "variant"),
        )

    # Binding the result to a lambda argument parses the text only once, however often it is referenced.
    return F.when(text.rlike(r"\A\s*+\{"), F.transform(F.array(wrapped), unwrap)[0])


def variant_to_map(value: ColumnOrName) -> Column:
    """Cast a variant object to a map from its top-level keys to variant values."""
    return as_column(value).cast("map<string, variant>")


def json_type(value: ColumnOrName) -> Column:
    """Return a variant's JSON type as one of the six lowercase type names, or null if the value is missing."""
    variant_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    type_map = F.create_map(
        *(F.lit(name) for pair in _JSON_TYPES.items() for name in pair)
    )
    return F.when(
        F.isnotnull(value),
        F.coalesce(F.try_element_at(type_map, variant_type), F.lit("number")),
    )
