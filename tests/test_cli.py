"""Test the CLI commands other than the four pipeline stages, using the edge-case tables."""

import pytest

from playtally import cli
from playtally.plans.activity_sketches import ActivitySketches
from playtally.plans.catalog_updates import StoredCatalog
from playtally.plans.incremental import PlayerDimensionLoader, SessionFactLoader
from playtally.plans.model_refresh import ChurnModelRegistry
from playtally.queries.sql import load_sql
from playtally.sources import replies
from tests.support import assert_matches_sql, rows


@pytest.fixture
def run(awkward_dir, tmp_path, capsys):
    """Provide a CLI runner that writes to ``tmp_path`` and returns the captured stdout."""

    def run_command(name, *options):
        cli.main([name, awkward_dir, str(tmp_path), *options])
        return capsys.readouterr().out

    return run_command


def test_load_batch_writes_fact_dimension_and_sketches_with_consistent_keys(
    spark, run, tmp_path
):
    run("load-batch", "--batch", "0")
    fact = SessionFactLoader(spark, f"{tmp_path}/sessions").read()
    dimension = PlayerDimensionLoader(spark, f"{tmp_path}/players").read()
    keys = ("player_id", "player_key")
    assert rows(fact.select(*keys).dropna().distinct()) == rows(dimension, *keys)
    assert not ActivitySketches(spark, f"{tmp_path}/activity").read().isEmpty()


def test_update_catalogs_is_idempotent(spark, run, awkward_dir, tmp_path):
    run("update-catalogs")
    run("update-catalogs")
    catalog_df = StoredCatalog(spark, f"{tmp_path}/store_stats", replies.STORE).read()
    assert_matches_sql(catalog_df, load_sql("store_stats_upsert"), awkward_dir)


def test_trained_model_scores_stream(run):
    assert "intercept" in run("train-model")
    assert "churn_risk" in run("stream", "--job", "churn-scoring")


def test_first_refresh_promotes_model_to_serving(spark, run, tmp_path):
    assert "promoted" in run("refresh-model", "--as-of", "2025-03-09T02:30")
    assert ChurnModelRegistry(spark, str(tmp_path)).serving_model().converged
