"""Storage for the star schema: four Parquet tables in one folder."""

from dataclasses import dataclass

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtally import schemas
from playtally.sources import files

_PARTITIONED_BY = {"fact_sessions": ["date"]}


@dataclass(frozen=True)
class Warehouse:
    """Reads and writes ``fact_sessions``, ``dim_players``, ``dim_games`` and ``dim_date``."""

    spark: SparkSession
    path: str

    def write(self, name: str, df: DataFrame) -> None:
        """Overwrite a whole table, dropping any date partitions absent from the new data."""
        (
            files.create_overwrite_writer(df, f"{self.path}/{name}")
            .option("partitionOverwriteMode", "static")
            .partitionBy(_PARTITIONED_BY.get(name, []))
            .parquet(f"{self.path}/{name}")
        )

    def read(self, name: str, with_event_seq: bool = False) -> DataFrame:
        """Read a table. Raise if it is missing or partially written.

        The fact table also stores each session's ``event_seq``; set ``with_event_seq`` to include it.
        """
        schema = StructType.fromDDL(
            schemas.WAREHOUSE_SCHEMAS[name] + ", event_seq bigint" * with_event_seq
        )
        files.require_complete(self.spark, f"{self.path}/{name}")
        return (
            self.spark.read.schema(schema)
            .parquet(f"{self.path}/{name}")
            .select(schema.names)
        )

    def read_all(self) -> dict[str, DataFrame]:
        """Read all four tables, keyed by name."""
        return {name: self.read(name) for name in schemas.WAREHOUSE_SCHEMAS}

    def query(self, sql: str) -> DataFrame:
        """Run a read-only SQL query that refers to the tables by name. Reject any other statement.

        The SQL runs as a subquery, where Spark's grammar does not allow writes. This only guards
        against mistakes; use storage permissions to protect against malicious users.
        """
        tables = self.read_all()
        ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
        escaped_sql = sql.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
        try:
            return self.spark.sql(
                f"WITH {ctes} SELECT * FROM (\n{escaped_sql}\n)", **tables
            )
        except ParseException as error:
            raise ValueError(
                f"the warehouse answers one read-only query: {error}"
            ) from error
