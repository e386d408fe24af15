"""JDBC access to a relational warehouse. Executors transfer the data; the driver only runs SQL statements."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillslip.sources.scratch import is_local_mode, create_temp_dir

URL_SETTING = "spark.tillslip.warehouse.url"


@dataclass(frozen=True)
class Dialect:
    """Database-specific column types."""

    json: str = "TEXT"
    instant: str = "TIMESTAMP WITH TIME ZONE"
    units_per_character: int = 1

    def text(self, max_chars: int) -> str:
        return f"VARCHAR({max_chars * self.units_per_character})"


# Derby measures string length in UTF-16 code units, and one character may need two.
_DIALECTS = {"derby": Dialect("CLOB", "TIMESTAMP", 2), "postgresql": Dialect("JSONB")}


class Warehouse:
    """A JDBC client for the database at ``url``. ``max_connections`` limits concurrent connections."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        max_connections: int = 8,
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.connections = max_connections
        self.dialect = _DIALECTS.get(url.removeprefix("jdbc:").split(":")[0], Dialect())

    @classmethod
    def configured(cls, spark: SparkSession) -> "Warehouse":
        """Return the warehouse set in the Spark config, falling back to a new embedded Derby database in local mode."""
        if url := spark.conf.get(URL_SETTING, None):
            return cls(spark, url)
        temp_uri = urlsplit(create_temp_dir(spark, "warehouse"))
        if not is_local_mode(spark) or temp_uri.scheme != "file":
            raise RuntimeError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        spark._jvm.System.setProperty(
            "derby.stream.error.file", f"{temp_uri.path}/derby.log"
        )
        spark._jvm.System.setProperty("derby.locks.waitTimeout", "-1")
        return cls(spark, f"jdbc:derby:{temp_uri.path}/prices;create=true")

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        jdbc_properties = self.spark._jvm.java.util.Properties()
        jdbc_properties.putAll(self.properties)
        connection = self.spark._jvm.java.sql.DriverManager.getConnection(
            self.url, jdbc_properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def execute(self, *statements: str) -> list[int]:
        """Run the statements in a single transaction and return the affected row count of each."""
        with self._transaction() as connection:
            return [
                connection.createStatement().executeLargeUpdate(statement)
                for statement in statements
            ]

    def number(self, query: str) -> int | None:
        """Run a scalar query and return its integer result."""
        with self._transaction() as connection:
            result = connection.createStatement().executeQuery(query)
            result.next()
            return result.getObject(1)

    def latest(self, table: str, column: str) -> Column:
        """Return a column's maximum timestamp, read through Spark to match the conversion applied on write."""
        query = f"(SELECT MAX({column}) AS latest FROM {table}) times"
        latest_df = self.spark.read.jdbc(self.url, query, properties=self.properties)
        return F.timestamp_micros(
            F.lit(latest_df.select(F.unix_micros("latest")).first()[0])
        )

    def has_table(self, name: str) -> bool:
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name
            )
            return metadata.getTables(
                None, connection.getSchema(), stored_name, None
            ).next()

    def write(self, df: DataFrame, table: str) -> None:
        """Create a table from ``df``. A task retried after its commit writes duplicate rows."""
        options = {
            **self.properties,
            "numPartitions": str(self.connections),
            "batchsize": "10000",
        }
        df.write.jdbc(self.url, table, properties=options)

    def read(self, table: str) -> DataFrame:
        """Read a table in parallel, partitioned by ``id`` range."""
        max_id = self.number(f"SELECT MAX(id) FROM {table}") or 0
        df = self.spark.read.jdbc(
            self.url,
            table,
            "id",
            0,
            max_id + 1,
            self.connections,
            properties=self.properties,
        )
        return df.toDF(*(name.lower() for name in df.columns))
