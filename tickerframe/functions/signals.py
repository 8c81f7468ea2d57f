"""Row-level column expressions that derive signals from prices, text and model output."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, octet_length, substring, when


def excess_return(returns: Column, benchmark: Column) -> Column:
    """Return the excess return over the benchmark, or null if either input is null."""
    return returns - benchmark


def direction_label(returns: Column) -> Column:
    """Return 1 for a positive return and 0 for a negative, zero or null return."""
    return when(returns > 0, 1).otherwise(0)


def bar_direction(close_price: Column, open_price: Column) -> Column:
    """Label a price bar as "up" or "down". A bar that closes at its open price counts as up."""
    return when(close_price >= open_price, "up").otherwise("down")


def predicted_class(probability: Column) -> Column:
    """Return 1 if the probability of a price increase exceeds 0.5, else 0."""
    return (probability > 0.5).cast("int")


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with the empty string."""
    return coalesce(text, lit(""))


def article_text(headline: Column | str, summary: Column | str) -> Column:
    """Concatenate the headline and summary into a single string."""
    return concat(text_or_empty(headline), lit(". "), text_or_empty(summary))


def truncate_text(text: Column, max_length: int | None) -> Column:
    """Truncate the text to ``max_length`` code points, or leave it unchanged if ``max_length`` is None."""
    if max_length is None:
        return text
    # Check the byte length first: it is O(1), whereas counting code points scans the string.
    return when(octet_length(text) <= max_length, text).otherwise(
        substring(text, 1, max_length)
    )


def signed_score(label: Column, confidence: Column) -> Column:
    """Return the confidence for a positive label, its negation for a negative label, and 0 otherwise."""
    return (
        when(label == "positive", confidence)
        .when(label == "negative", -confidence)
        .otherwise(0.0)
    )
