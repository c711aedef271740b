"""Strict parsing of JSON objects in string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(text: Column, ddl: str) -> Column:
    """Parse a JSON object with the schema `ddl`, returning null unless the entire string is one valid object.

    Fields that are missing or have the wrong type are null, and the remaining fields are still parsed.
    """
    return F.when(
        _is_single_json_value(text), F.from_json(text, ddl, _STRICT_JSON_OPTIONS)
    )


def _is_single_json_value(text: Column) -> Column:
    """Return whether the text is a single JSON value with no trailing content, which Spark's parser would ignore.

    Wrapping the text forces parsing up to a closing bracket. No trailing text is valid in both an array and an object.
    """
    in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.json_object_keys(F.concat(F.lit('{"value":'), text, F.lit("}")))
    return in_array.isNotNull() & in_object.isNotNull()
