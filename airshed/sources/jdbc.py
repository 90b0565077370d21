"""JDBC access to an external database table. Rows are read and written by executors, never the driver."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from airshed.operators.constraints import Constraints
from airshed.schemas import Schema
from airshed.workspace import is_single_process

# Rows per insert; larger statements risk timing out.
BATCH_ROWS = 5_000

_CONFIG_PREFIX = "spark.airshed.jdbc"
_EMBEDDED_DATABASE_URL = "jdbc:derby:memory:airshed;create=true"

_STANDARD_TYPES = {
    "int": "INTEGER",
    "bigint": "BIGINT",
    "float": "REAL",
    "double": "DOUBLE PRECISION",
    "timestamp_ntz": "TIMESTAMP",
    "string": "VARCHAR({length})",
}
# Overrides for dialects where a standard type has different semantics or rejects Spark's nulls.
_DIALECT_TYPES = {
    "derby": {"nullable string": "CLOB({length})"},
    "mysql": {"float": "FLOAT", "timestamp_ntz": "DATETIME(6)"},
    "mariadb": {"float": "FLOAT", "timestamp_ntz": "DATETIME(6)"},
    "sqlserver": {"timestamp_ntz": "DATETIME2"},
}


@dataclass(frozen=True)
class DatabaseTable:
    """A table at a JDBC ``url``, accessed with at most ``connections`` concurrent connections.

    ``properties``, such as ``user`` and ``password``, are passed to the connection unchanged.
    """

    spark: SparkSession
    url: str
    name: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(
        cls, spark: SparkSession, name: str, url: str = "", max_connections: int = 8
    ) -> "DatabaseTable":
        """A table reached with the session's ``spark.airshed.jdbc.url``, ``.user`` and ``.password``.

        A single-process session without any URL gets the embedded database that ships with Spark,
        which lives in memory and which only that process can see.
        """
        settings = {
            key: spark.conf.get(f"{_CONFIG_PREFIX}.{key}", None)
            for key in ("url", "user", "password")
        }
        url = url or settings["url"]
        if not url and not is_single_process(spark):
            raise RuntimeError(
                f"Set {_CONFIG_PREFIX}.url to a database that every executor can reach."
            )
        credentials = {
            key: settings[key]
            for key in ("user", "password")
            if settings[key] is not None
        }
        return cls(
            spark, url or _EMBEDDED_DATABASE_URL, name, credentials, max_connections
        )

    def create_if_absent(self, schema: Schema, constraints: Constraints) -> None:
        """Create the table if it doesn't exist, with its primary key, NOT NULL constraints and string lengths."""
        with self._connect() as connection:
            statement = connection.createStatement()
            try:
                statement.executeQuery(f"SELECT 1 FROM {self.name} WHERE 1 = 0").close()
            except Py4JJavaError:
                quote = connection.getMetaData().getIdentifierQuoteString()
                statement.executeUpdate(self._definition(schema, constraints, quote))

    def truncate(self) -> None:
        """Delete all rows, keeping the table definition."""
        with self._connect() as connection:
            connection.createStatement().executeUpdate(f"TRUNCATE TABLE {self.name}")

    def append(self, df: DataFrame) -> None:
        """Insert rows in batches, matching columns by name.

        Each task runs in one transaction, so a lost executor's inserts are rolled back before the task
        is retried.
        """
        writer = df.write.options(batchsize=BATCH_ROWS, numPartitions=self.connections)
        writer.jdbc(
            self.url, self.name, mode="append", properties=dict(self.properties)
        )

    def refill(self, df: DataFrame, max_attempts: int = 3) -> None:
        """Truncate and reload the table, inserting each row exactly once.

        If an executor is lost just after its task commits, the retried task hits a duplicate key error.
        The only safe recovery is to truncate and restart the load.
        """
        for attempts_left in reversed(range(max_attempts)):
            self.truncate()
            try:
                self.append(df)
            except Py4JJavaError as error:
                if not attempts_left or "duplicate" not in str(error).lower():
                    raise
            else:
                return

    def read(self, partition_column: str | None = None) -> DataFrame:
        """Read the table, in parallel over ranges of the integer ``partition_column`` if given."""
        reader = self.spark.read.options(preferTimestampNTZ=True, fetchsize=BATCH_ROWS)
        if partition_column is None:
            return reader.jdbc(self.url, self.name, properties=dict(self.properties))
        with self._connect() as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
            column = f"{quote}{partition_column}{quote}"
            bounds = connection.createStatement().executeQuery(
                f"SELECT MIN({column}), MAX({column}) FROM {self.name}"
            )
            bounds.next()
            lower = bounds.getLong(1)
            upper = bounds.getLong(2)
            bounds.close()
        return reader.jdbc(
            self.url,
            self.name,
            partition_column,
            lower,
            upper,
            self.connections,
            properties=dict(self.properties),
        )

    def _definition(self, schema: Schema, constraints: Constraints, quote: str) -> str:
        types = {**_STANDARD_TYPES, **_DIALECT_TYPES.get(self.url.split(":")[1], {})}
        clauses = []
        for name, sql_type in schema.items():
            required = name in constraints.required
            type_ddl = (
                f"{types[sql_type]} NOT NULL"
                if required
                else types.get(f"nullable {sql_type}", types[sql_type])
            )
            clauses.append(
                f"{quote}{name}{quote} {type_ddl.format(length=constraints.max_lengths.get(name))}"
            )
        if constraints.primary_key:
            clauses.append(
                f"PRIMARY KEY ({', '.join(quote + name + quote for name in constraints.primary_key)})"
            )
        return f"CREATE TABLE {self.name} ({', '.join(clauses)})"

    @contextmanager
    def _connect(self) -> Iterator:
        java = self.spark._jvm.java
        java_properties = java.util.Properties()
        for key, value in self.properties.items():
            java_properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(self.url, java_properties)
        try:
            yield connection
        finally:
            connection.close()
