"""Flatten the raw JSON responses from the game metadata and store statistics services.

Numeric fields are declared as strings and string fields as variants, so a value of the wrong type
becomes null instead of invalidating the whole response. The flatten functions keep every response
and tag invalid ones with a ``skip_reason`` for reporting.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    expr,
    forall,
    format_string,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    max_by,
    schema_of_variant,
    size,
    struct,
    transform,
    try_variant_get,
    when,
)

from playtally import schemas
from playtally.functions.numeric import round_half_even
from playtally.functions.text import null_unless_matches
from playtally.sources.inputs import read_input

_METADATA_BODY_SCHEMA = """
    id string, slug variant, name variant, released variant, rating string, ratings_count string,
    metacritic string, playtime string, genres array<struct<name: variant>>,
    platforms array<struct<platform: struct<name: variant>>>, esrb_rating variant"""

# Maps each store counter's output column to its JSON key in the response.
_STORE_COUNTERS = {
    "players_2weeks": "players_2weeks",
    "players_forever": "players_forever",
    "average_2weeks_mins": "average_2weeks",
    "median_2weeks_mins": "median_2weeks",
    "average_forever_mins": "average_forever",
    "median_forever_mins": "median_forever",
    "positive_reviews": "positive",
    "negative_reviews": "negative",
}
_STORE_BODY_SCHEMA = "name variant, owners variant, price string, " + ", ".join(
    f"{key} string" for key in _STORE_COUNTERS.values()
)
_NO_OWNERS = "0 .. 0"

_NUMBER_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unparsed",
}


def flatten_game_metadata(replies: DataFrame) -> DataFrame:
    """Return one catalog row per response, with its id, fetch time, requested slug and skip reason."""
    body = col("json")
    genres = _default_if_absent("genres", _join_names(body["genres"]["name"]), "")
    platforms = _default_if_absent(
        "platforms", _join_names(body["platforms"]["platform"]["name"]), ""
    )
    validation_error = when(genres.isNull(), "bad_genres").when(
        platforms.isNull(), "bad_platforms"
    )
    return _parse_bodies(
        replies, _METADATA_BODY_SCHEMA, ["genres", "platforms"]
    ).select(
        "response_id",
        "fetched_at",
        col("slug").alias("requested"),
        coalesce("failure", validation_error).alias("skip_reason"),
        _parse_integer(body["id"]).alias("game_id"),
        _parse_string(body["slug"]).alias("slug"),
        _parse_string(body["name"]).alias("name"),
        _parse_string(body["released"]).alias("released"),
        _parse_double(body["rating"]).alias("rating"),
        _parse_integer(body["ratings_count"]).alias("ratings_count"),
        _parse_double(body["metacritic"]).alias("metacritic"),
        _parse_double(body["playtime"]).alias("playtime_avg_hrs"),
        genres.alias("genres"),
        platforms.alias("platforms"),
        _parse_string(try_variant_get(body["esrb_rating"], "$.name", "variant")).alias(
            "esrb_rating"
        ),
    )


def flatten_store_stats(replies: DataFrame) -> DataFrame:
    """Return one statistics row per response, with its id, fetch time, requested app and skip reason.

    Defaults apply only to absent keys; an explicit null stays null. Source prices are in cents.
    """
    body = col("json")
    price_cents = _default_if_absent("price", _parse_double(body["price"]), 0.0)
    counter_columns = [
        _default_if_absent(key, _parse_integer(body[key]), 0).alias(name)
        for name, key in _STORE_COUNTERS.items()
    ]
    keys_with_defaults = ["name", "owners", "price", *_STORE_COUNTERS.values()]
    return _parse_bodies(replies, _STORE_BODY_SCHEMA, keys_with_defaults).select(
        "response_id",
        "fetched_at",
        col("app_id").cast("string").alias("requested"),
        coalesce("failure", when(price_cents.isNull(), "bad_price")).alias(
            "skip_reason"
        ),
        "app_id",
        _default_if_absent(
            "name", _parse_string(body["name"]), col("requested_name")
        ).alias("name"),
        _default_if_absent("owners", _parse_string(body["owners"]), _NO_OWNERS).alias(
            "owners_estimate"
        ),
        *counter_columns,
        round_half_even(price_cents / 100, 2).alias("price_usd"),
        array_contains("keys", "price").alias("states_price"),
        "requested_name",
    )


@dataclass(frozen=True)
class Service:
    """A polled service, with its raw response table and the catalog it updates."""

    replies: str
    catalog: str
    key: str
    flatten: Callable[[DataFrame], DataFrame]

    @property
    def columns(self) -> list[str]:
        """The catalog's column names."""
        return schemas.column_names(schemas.INPUT_SCHEMAS[self.catalog])

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read and flatten all of this service's responses in an input folder."""
        return self.flatten(read_input(spark, folder, self.replies))


METADATA = Service(
    "catalog_responses", "game_catalog", "game_id", flatten_game_metadata
)
STORE = Service("store_responses", "store_stats", "app_id", flatten_store_stats)
SERVICES = (METADATA, STORE)


def accepted(responses_df: DataFrame) -> DataFrame:
    """Return the flattened responses that have no skip reason."""
    return responses_df.filter(col("skip_reason").isNull()).drop("skip_reason")


def get_skipped_responses(responses_df: DataFrame) -> DataFrame:
    """Return the skipped responses, each with its HTTP status or error."""
    report_columns = ("response_id", "fetched_at", "requested", "skip_reason")
    return responses_df.filter(col("skip_reason").isNotNull()).select(*report_columns)


def count_response_outcomes(responses_df: DataFrame) -> DataFrame:
    """Count responses and distinct requested titles by outcome (skip reason or ``accepted``)."""
    return responses_df.groupBy(
        coalesce("skip_reason", lit("accepted")).alias("outcome")
    ).agg(
        count("*").alias("replies"),
        count_distinct("requested").alias("titles"),
        F.max("fetched_at").alias("last_seen"),
    )


def latest(responses_df: DataFrame, key: str) -> DataFrame:
    """Return the latest response per ``key``. Retries share a timestamp, so the highest id breaks ties."""
    latest_response = max_by(
        struct(*responses_df.columns), struct("fetched_at", "response_id")
    )
    return (
        responses_df.groupBy(key).agg(latest_response.alias("reply")).select("reply.*")
    )


def _parse_bodies(
    replies: DataFrame, schema: str, keys_with_defaults: list[str]
) -> DataFrame:
    """Add the parsed body as ``json``, and any HTTP or parse error as ``failure``.

    The ``keys`` column shows which of ``keys_with_defaults`` are present. A body is parsed a second
    time only if one of those fields is null, to check whether its key is absent.
    """
    status = col("http_status")
    values = col("values")
    # The parser stops after the first value, so wrap the body in an array to detect trailing content.
    wrapped_body = concat(lit('{"values": ['), "body", lit(", {}]}"))
    wrapper_schema = f"values array<struct<{schema}>>, _unparsed string"
    is_single_object = (
        col("body").rlike(r"\A\s*\{") & isnull("_unparsed") & (size(values) == 2)
    )
    failure = (
        when(status.isNull(), "no_response")
        .when(status != 200, format_string("http_%d", status))
        .when(~is_single_object.eqNullSafe(True), "malformed_body")
    )
    all_non_null = expr(
        " AND ".join(f"get(values, 0).{key} IS NOT NULL" for key in keys_with_defaults)
    )
    keys = when(all_non_null, lit(keys_with_defaults)).otherwise(
        json_object_keys("body")
    )
    parse_result = struct(
        get(values, 0).alias("json"), keys.alias("keys"), failure.alias("failure")
    )
    # Use generators so these expressions are evaluated once, not once per pushed-down predicate.
    parsed_df = replies.select(
        "*",
        inline(array(from_json(wrapped_body, wrapper_schema, _STRICT_JSON_OPTIONS))),
    )
    return parsed_df.select(*replies.columns, inline(array(parse_result)))


def _default_if_absent(key: str, value: Column, default: Any) -> Column:
    return when(array_contains("keys", key), value).otherwise(default)


def _parse_string(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def _parse_double(text: Column) -> Column:
    return null_unless_matches(text, _NUMBER_PATTERN).cast("double")


def _parse_integer(text: Column) -> Column:
    number = text.try_cast("decimal(38,18)")
    return when(number % 1 == 0, number.try_cast("long"))


def _join_names(names: Column) -> Column:
    """Join an array of names with commas. Return null unless every element is a string."""
    parsed_names = transform(names, _parse_string)
    return when(forall(parsed_names, isnotnull), array_join(parsed_names, ", "))
