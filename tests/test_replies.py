"""Tests for flattening JSON API responses. All bodies, including malformed ones, are synthetic."""

from playtally.plans.catalog_updates import StoredCatalog
from playtally.queries.ingest import polling_health
from playtally.sources import replies
from tests import awkward
from tests.support import NAN, time_after_start, rows, table


def flatten(spark, service, bodies, **overrides):
    request = {"slug": "asked", "app_id": 1, "requested_name": "Asked"}
    records = [
        {
            "response_id": n,
            "fetched_at": time_after_start(),
            "http_status": 200,
            "body": body,
            **request,
            **overrides,
        }
        for n, body in enumerate(bodies)
    ]
    return service.flatten(table(spark, service.replies, records)).orderBy(
        "response_id"
    )


def test_accepts_only_single_json_object_with_named_array_entries(spark):
    expected = {
        " {} \n": None,
        '{"id": 1, "id": 2, "other": {"a": 1, "a": 2}}': None,
        '{"id": 1': "malformed_body",
        '{"id": 1, "other": [1,': "malformed_body",
        '{"id": 1} trailing': "malformed_body",
        '{"id": 1}{"id": 2}': "malformed_body",
        '{"id": 1}]': "malformed_body",
        "{'id': 1}": "malformed_body",
        '[{"id": 1}]': "malformed_body",
        "<html></html>": "malformed_body",
        "null": "malformed_body",
        "": "malformed_body",
        None: "malformed_body",
        '{"genres": "Racing"}': "malformed_body",
        '{"genres": {"name": "Racing"}}': "malformed_body",
        '{"genres": ["Racing"]}': "malformed_body",
        '{"genres": null}': "bad_genres",
        '{"genres": [null]}': "bad_genres",
        '{"genres": [{"name": "A"}, {"name": 5}]}': "bad_genres",
        '{"platforms": [{"name": "Desk"}]}': "bad_platforms",
    }
    responses = flatten(spark, replies.METADATA, expected).collect()
    assert (
        dict(zip(expected, (response.skip_reason for response in responses)))
        == expected
    )


def test_failed_request_is_reported_with_http_status(spark):
    for status, reason in [(429, "http_429"), (None, "no_response")]:
        flat_df = flatten(spark, replies.METADATA, ["{}"], http_status=status)
        assert rows(replies.get_skipped_responses(flat_df)) == [
            (0, time_after_start(), "asked", reason)
        ]


def test_invalid_field_becomes_null_without_rejecting_response(spark):
    body = r"""{"rating": "good", "id": 7.0, "ratings_count": 1.5, "metacritic": [1], "slug": {},
        "playtime": 2e1, "esrb_rating": "Teen", "name": " \u00c9\"\n\ud83c\udfb2", "released": "",
        "genres": [{"name": "B"}, {"name": "A, a"}]}"""
    flat_df = replies.accepted(flatten(spark, replies.METADATA, [body]))
    assert rows(flat_df, *replies.METADATA.columns) == [
        (7, None, ' É"\n🎲', "", None, None, None, 20.0, "B, A, a", "", None)
    ]


def test_store_defaults_apply_only_to_missing_keys(spark):
    bodies = [
        "{}",
        '{"name": null, "owners": null, "positive": null, "negative": true}',
    ]
    flat_df = flatten(spark, replies.STORE, bodies)
    columns = (
        "name",
        "owners_estimate",
        "positive_reviews",
        "negative_reviews",
        "price_usd",
    )
    assert rows(flat_df, *columns) == [
        (None, None, None, None, 0.0),
        ("Asked", "0 .. 0", 0, 0, 0.0),
    ]


def test_price_is_parsed_as_cents_from_number_or_string(spark):
    prices = ["2999", '"2999"', "12.5", "null", '"free"', '"NaN"', '""', "true"]
    flat_df = flatten(
        spark, replies.STORE, [f'{{"price": {price}}}' for price in prices]
    )
    actual = [
        response.skip_reason or response.price_usd for response in flat_df.collect()
    ]
    assert actual == [29.99, 29.99, 0.12, *["bad_price"] * 5]


def test_polling_health_counts_every_response(spark, awkward_dir):
    health = (
        polling_health(spark, awkward_dir).filter("service = 'store_stats'").collect()
    )
    raw_responses = awkward.tables()["store_responses"]
    not_found = [
        response for response in raw_responses if response["http_status"] == 404
    ]
    assert sum(row.replies for row in health) == len(raw_responses)
    assert [row[2:] for row in health if row.outcome == "http_404"] == [
        (
            len(not_found),
            len({r["app_id"] for r in not_found}),
            max(r["fetched_at"] for r in not_found),
        )
    ]


def test_catalog_upsert_ignores_stale_and_duplicate_responses(spark, tmp_path):
    def build_update(hour, name):
        bodies = [
            f'{{"id": {game_id}, "name": "{name}"}}' for game_id in (1, 3, "null")
        ]
        return flatten(
            spark, replies.METADATA, bodies, fetched_at=time_after_start(hours=hour)
        )

    seed_rows = [
        {"game_id": game_id, "name": "seed", "rating": NAN} for game_id in (1, 2)
    ]
    catalog = StoredCatalog(spark, str(tmp_path), replies.METADATA)
    catalog.seed(table(spark, "game_catalog", seed_rows))
    for update_df in (
        build_update(2, "new"),
        build_update(1, "old"),
        build_update(1, "old"),
    ):
        catalog.apply(update_df)
    assert rows(
        catalog.read(), "game_id", "name", "rating", "fetched_at", "outcome"
    ) == [
        (1, "new", None, time_after_start(hours=2), "updated"),
        (2, "seed", None, None, "kept"),
        (3, "new", None, time_after_start(hours=2), "inserted"),
    ]
