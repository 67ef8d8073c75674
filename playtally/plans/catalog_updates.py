"""Upsert the latest valid API response for each entry into a stored catalog."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, lit

from playtally import schemas
from playtally.functions.numeric import replace_nans_with_null
from playtally.sources import replies
from playtally.sources.batch_tables import KeyedTable, LoadLedger
from playtally.sources.inputs import read_input
from playtally.sources.scratch import materialize


class StoredCatalog:
    """The catalog of one polled service. Entries are never deleted.

    Each row records its source response, so responses can be replayed or applied out of order
    without an older one overwriting a newer one.
    """

    def __init__(
        self, spark: SparkSession, path: str, service: replies.Service
    ) -> None:
        lineage_schema = "fetched_at timestamp_ntz, response_id bigint, seeded boolean"
        schema = f"{schemas.INPUT_SCHEMAS[service.catalog]}, {lineage_schema}"
        self._service = service
        self._ledger = LoadLedger(spark, f"{path}/loaded")
        self._table = KeyedTable(spark, f"{path}/entries", schema, [service.key])

    def is_started(self) -> bool:
        """Return whether any batch has been committed."""
        return self._ledger.next_batch() > 0

    def seed(self, catalog: DataFrame) -> None:
        """Seed from a flat catalog that predates all responses, unless already initialized."""
        rows = replace_nans_with_null(catalog).selectExpr(
            "*",
            "CAST(NULL AS timestamp_ntz) AS fetched_at",
            "CAST(NULL AS bigint) AS response_id",
            "true AS seeded",
        )
        self._ledger.load_once(0, lambda: self._table.upsert(0, rows))

    def apply(self, responses: DataFrame) -> None:
        """Upsert flattened responses, skipping those that failed, are malformed or have no id."""
        updates = (
            replies.accepted(responses)
            .filter(isnotnull(self._service.key))
            .select(*self._service.columns, "fetched_at", "response_id")
        )
        latest = materialize(replies.latest(updates, self._service.key))
        rows = latest.withColumn("seeded", lit(False))
        batch_id = self._ledger.next_batch()
        self._ledger.load_once(
            batch_id, lambda: self._table.accumulate(batch_id, rows, self._newest)
        )

    def read(self) -> DataFrame:
        """Return the catalog with each row's fetch time and ``outcome`` relative to the seed."""
        outcome = """
            CASE WHEN fetched_at IS NULL THEN 'kept'
                 WHEN seeded THEN 'updated'
                 ELSE 'inserted'
            END"""
        return self._table.read().select(
            *self._service.columns, "fetched_at", expr(outcome).alias("outcome")
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        """Keep the latest version per key. Seed rows have no fetch time and count as oldest."""
        was_seeded = F.max("seeded").over(Window.partitionBy(self._service.key))
        return replies.latest(
            versions.withColumn("seeded", was_seeded), self._service.key
        )


def run_catalog_update(
    spark: SparkSession, service: replies.Service, input_dir: str, output_dir: str
) -> DataFrame:
    """Upsert responses into the stored catalog, seeding it from the flat catalog on first run."""
    catalog = StoredCatalog(spark, f"{output_dir}/{service.catalog}", service)
    if not catalog.is_started():
        catalog.seed(read_input(spark, input_dir, service.catalog))
    catalog.apply(service.read(spark, input_dir))
    return catalog.read()
