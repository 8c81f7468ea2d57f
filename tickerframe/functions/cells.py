"""Validation and parsing for the raw string columns of a price file. Each function takes a column name.

Spark's casts are too lenient for validation: they accept ``12.5d`` and ``inf`` as numbers and
``2025-08`` as a date. Values are therefore validated with regular expressions and cast only for conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_MISSING_PATTERN = r"\A *(?i:nan)? *\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?=\.?\d)(\d*+)\.?+(\d*+)(?:[eE]([+-]?\d+))? *\z"
_ZERO_PATTERN = r"\A *[+-]?[0.]+(?:[eE].*)? *\z"

# Fast path: nearly all values match one of these patterns, which allow too few digits to overflow.
_PLAIN_PRICE_PATTERN = r"\A\d{1,18}+\.?+\d{0,18}+\z"
_PLAIN_VOLUME_PATTERN = r"\A\d{1,18}+\z"


def is_ticker_row(date_col: str) -> Column:
    """Check whether a row is the secondary header that repeats the symbol in some files."""
    return expr(f"{date_col} IS NULL OR trim({date_col}) IN ('', 'Ticker')")


def parse_date(col_name: str) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null for any other input."""
    return expr(
        f"CASE WHEN trim({col_name}) RLIKE r'{_DATE_PATTERN}' THEN try_cast({col_name} AS date) END"
    )


def parse_price(col_name: str) -> Column:
    """Parse a valid price as a double. Blank and ``NaN`` values become null."""
    return expr(f"nanvl(try_cast({col_name} AS double), NULL)")


def parse_volume(col_name: str) -> Column:
    """Parse a valid volume as a bigint without precision loss, even in scientific notation such as ``12e+02``."""
    return expr(f"""CASE
            WHEN {col_name} RLIKE r'{_PLAIN_VOLUME_PATTERN}' THEN try_cast({col_name} AS bigint)
            WHEN {col_name} RLIKE r'{_ZERO_PATTERN}' THEN 0
            ELSE {_cast_bigint_via_decimal(col_name)}
        END""")


def is_valid_price(col_name: str) -> Column:
    """Check whether a value is missing or a finite decimal number."""
    return expr(f"""CASE
            WHEN {col_name} IS NULL OR {col_name} RLIKE r'{_PLAIN_PRICE_PATTERN}' THEN true
            WHEN {col_name} RLIKE r'{_DECIMAL_PATTERN}' THEN abs(try_cast({col_name} AS double)) < double('Infinity')
            ELSE {col_name} RLIKE r'{_MISSING_PATTERN}'
        END""")


def is_valid_volume(col_name: str) -> Column:
    """Check whether a value is missing or a whole number that fits in a bigint."""
    return expr(f"""CASE
            WHEN {col_name} IS NULL OR {col_name} RLIKE r'{_PLAIN_VOLUME_PATTERN}' THEN true
            WHEN {col_name} NOT RLIKE r'{_DECIMAL_PATTERN}' THEN {col_name} RLIKE r'{_MISSING_PATTERN}'
            WHEN {col_name} RLIKE r'{_ZERO_PATTERN}' THEN true
            WHEN {_is_whole_number(col_name)} THEN {_cast_bigint_via_decimal(col_name)} IS NOT NULL
            ELSE false
        END""")


def _cast_bigint_via_decimal(col_name: str) -> str:
    return f"try_cast(try_cast({col_name} AS decimal(38, 0)) AS bigint)"


def _is_whole_number(col_name: str) -> str:
    """Build a whole-number predicate on the raw digits, since any numeric cast rounds off a long enough fraction."""
    int_part, frac_part, exponent = (
        f"regexp_extract({col_name}, r'{_DECIMAL_PATTERN}', {group})"
        for group in (1, 2, 3)
    )
    last_nonzero_pos = f"length(trim(TRAILING '0' FROM {int_part} || {frac_part}))"
    return f"{last_nonzero_pos} - length({int_part}) <= if({exponent} = '', 0, try_cast({exponent} AS int))"
