"""Parsing of news API responses from rows with an HTTP ``status`` and a JSON ``body``."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

ITEMS_SCHEMA = "array<struct<datetime: bigint, headline: string, summary: string>>"
HTTP_OK = 200

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'trouble')"


def parse_response_items() -> Column:
    """Parse the items of a response, returning null if it is invalid. A non-integer ``datetime`` becomes null.

    A valid response has status 200 and a well-formed JSON array of objects. ``from_json`` is too lenient in two ways:

    * It accepts a single object, or an array with trailing content. The body is therefore wrapped in an
      envelope whose last field must be parsed. Because a body could inject envelope fields, it must also
      yield exactly one element when wrapped in an array. Only a single JSON value passes both checks.
    * It continues past values it cannot parse. In that case only, the body is parsed again without
      converting any of its values, to distinguish a type mismatch from a syntax error.
    """
    envelope = (
        """concat('{"items":', body, ',"bytes":', string(octet_length(body)), '}')"""
    )
    parsed = f"from_json({envelope}, 'items {ITEMS_SCHEMA}, bytes int, trouble string', {_STRICT_JSON_OPTIONS})"
    syntax_check = f"from_json({envelope}, 'bytes int', {_STRICT_JSON_OPTIONS})"
    is_valid = f"""result.bytes = octet_length(body)
        AND (result.trouble IS NULL OR {syntax_check}.bytes = octet_length(body))
        AND json_array_length(concat('[', body, ']')) = 1
        AND forall(result.items, item -> item IS NOT NULL)"""
    # Filter a single-element array so the predicate can reference the result repeatedly without reparsing it.
    return expr(
        f"CASE WHEN status = {HTTP_OK} THEN get(filter(array({parsed}), result -> {is_valid}), 0).items END"
    )


def outcome(item_count: Column) -> Column:
    """Classify a request by its HTTP status and parsed item count, which is null for an invalid response."""
    return (
        when(col("status").isNull(), "no_answer")
        .when(col("status") != HTTP_OK, "refused")
        .when(item_count.isNull(), "malformed")
        .when(item_count == 0, "empty")
        .otherwise("ok")
    )
