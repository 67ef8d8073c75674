"""Parser for uploaded CSV event files, each of which has its own header.

Spark's CSV reader assumes one schema for all files and does not expose line numbers, so files are
passed in as ``(file_name, content)`` rows and parsed with column expressions, without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    concat,
    explode,
    expr,
    get,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from playtally.functions.text import empty_to_null, null_unless_matches
from playtally.functions.times import parse_timestamp

EVENT_SCHEMA = """
    file_name string, line_no bigint, player_id string, event_type string, game string,
    platform string, region string, player_type string, event_ts timestamp_ntz,
    session_duration_mins double, amount_usd double, is_churned boolean"""
QUARANTINE_SCHEMA = "file_name string, line_no bigint, reason string, raw_line string"

# Columns to read, by header name; all others are ignored.
_TEXT_COLUMNS = ("player_id", "event_type", "game", "platform", "region", "player_type")
_COLUMNS = (
    *_TEXT_COLUMNS,
    "timestamp",
    "session_duration_mins",
    "amount_usd",
    "is_churned",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"'
_FIELD_PATTERN = rf'{_QUOTED_PATTERN}[^,]*+|(?!")[^,]*+'
_DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
_BOOLEAN_PATTERN = r"(?i:true|false)"


def parse_lines(uploads: DataFrame) -> DataFrame:
    """Parse each non-empty data line into a typed row, with any validation error in ``reason``."""
    parsed_columns = {
        "event_ts": parse_timestamp(col("timestamp")),
        "duration": null_unless_matches(
            col("session_duration_mins"), _DECIMAL_PATTERN
        ).cast("double"),
        "amount": null_unless_matches(col("amount_usd"), _DECIMAL_PATTERN).cast(
            "double"
        ),
        "flag": null_unless_matches(col("is_churned"), _BOOLEAN_PATTERN).cast(
            "boolean"
        ),
    }
    rejection_reason = expr("""
        CASE WHEN NOT fits_header THEN 'field_count'
             WHEN event_ts IS NULL THEN 'timestamp'
             WHEN duration IS NULL AND session_duration_mins IS NOT NULL THEN 'duration'
             WHEN amount IS NULL AND amount_usd IS NOT NULL THEN 'amount'
             WHEN flag IS NULL AND is_churned IS NOT NULL THEN 'flag'
        END""")
    return (
        _split_by_header(uploads)
        .withColumns(parsed_columns)
        .select(
            "file_name",
            "line_no",
            *_TEXT_COLUMNS,
            "event_ts",
            col("duration").alias("session_duration_mins"),
            col("amount").alias("amount_usd"),
            col("flag").alias("is_churned"),
            rejection_reason.alias("reason"),
            "raw_line",
        )
    )


def filter_valid_events(parsed_lines: DataFrame) -> DataFrame:
    """Return the parsed lines that passed validation."""
    return parsed_lines.filter(col("reason").isNull()).drop("reason", "raw_line")


def quarantined(parsed_lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their raw text and rejection reason."""
    invalid_lines = parsed_lines.filter(col("reason").isNotNull())
    return invalid_lines.select("file_name", "line_no", "reason", "raw_line")


def _split_by_header(uploads: DataFrame) -> DataFrame:
    """Split files into lines and lines into string columns, parsing each file's header once."""
    column_indexes = array(
        *[array_position("header", name).cast("int") - 1 for name in _COLUMNS]
    )
    content = replace("content", lit("\r\n"), lit("\n"))
    # With plain posexplode, Spark would split each file two more times just to check for emptiness.
    indexed_lines = posexplode_outer("lines").alias("index", "raw_line")
    lines = (
        uploads.select("file_name", split(content, "\n").alias("lines"))
        .withColumn("header", _split_fields(get("lines", 0)))
        .withColumns({"width": array_size("header"), "places": column_indexes})
        .select("file_name", "width", "places", indexed_lines)
        .filter("index > 0 AND raw_line != ''")
        # explode blocks predicate pushdown, so each line is split once, not once per predicate.
        .withColumn("fields", explode(array(_split_fields(col("raw_line")))))
    )
    return lines.select(
        "file_name",
        (col("index") + 1).cast("long").alias("line_no"),
        "raw_line",
        (array_size("fields") == col("width")).eqNullSafe(True).alias("fits_header"),
        *[
            empty_to_null(get("fields", col("places")[index])).alias(name)
            for index, name in enumerate(_COLUMNS)
        ],
    )


def _split_fields(line: Column) -> Column:
    """Split a CSV line into fields and unquote them. Return null if a quote is unterminated."""

    def unquote(field: Column) -> Column:
        unquoted = regexp_replace(field, rf"\A{_QUOTED_PATTERN}", "$1")
        unescaped = replace(unquoted, lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    terminated_line = concat(line, lit(","))
    fields = regexp_extract_all(terminated_line, lit(f"({_FIELD_PATTERN}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        terminated_line.rlike(rf"\A(?:(?:{_FIELD_PATTERN}),)*+\z"),
        transform(fields, unquote),
    )
