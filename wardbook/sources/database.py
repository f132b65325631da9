"""Relational database tables accessed over JDBC."""

from collections.abc import Collection, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace
from datetime import date
from itertools import batched
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from wardbook.functions.dates import is_on_or_after
from wardbook.functions.numbers import finite_or_null
from wardbook.operators.calendar import collect_distinct_days
from wardbook.schemas import DOUBLE
from wardbook.session import is_local_mode
from wardbook.sources.scratch import checkpoint
from wardbook.sources.tables import Table, empty_dataframe

JDBC_BATCH_SIZE = 10_000
MAX_OVERWRITE_ATTEMPTS = 3
DAYS_PER_STATEMENT = 500
# Session config prefixes for the JDBC options and table names of the database used by the queries.
DATABASE_CONF_PREFIX = "spark.wardbook.database."
TABLE_CONF_PREFIX = "spark.wardbook.table."


def nullify_non_finite(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null, since most databases reject them."""
    return rows.withColumns(
        {c.name: finite_or_null(c.name) for c in rows.schema if c.dataType == DOUBLE}
    )


@dataclass(frozen=True)
class DatabaseTable(Table):
    """A database table, read and written over at most ``connections`` concurrent connections.

    ``options`` are Spark's JDBC options: ``url`` and any credentials the database requires.
    A ``numPartitions`` option overrides ``connections``. Appends and replacements go through a
    staging table and commit in one transaction, so interruptions and task retries cannot duplicate rows.
    """

    spark: SparkSession
    schema: StructType
    name: str
    options: Mapping[str, str] = field(repr=False)
    connections: int = 8

    def create(self) -> None:
        self._write(empty_dataframe(self.spark, self.schema), "append")

    def read(self) -> DataFrame:
        """Read the table, in parallel by ``list_time`` range if it has that column."""
        return (
            self.read_from(None)
            if "list_time" in self.schema.names
            else self._fetch(None, None)
        )

    def read_from(self, watermark: date | None) -> DataFrame:
        min_day, max_day = self._day_range()
        return self._fetch(
            max(min_day, watermark) if min_day and watermark else min_day, max_day
        ).filter(is_on_or_after("list_time", watermark))

    def read_days(self, days: Collection[date]) -> DataFrame:
        return self._fetch(min(days, default=None), max(days, default=None)).filter(
            col("list_time").isin(*days)
        )

    def append(self, rows: DataFrame) -> None:
        self.replace_days(rows, days=())

    def replace_days(
        self, rows: DataFrame, days: Collection[date] | None = None
    ) -> None:
        self.create()
        columns = ", ".join(map(self._quoted, self.schema.names))
        with self._staged(rows) as staging:
            date_literals = [
                f"{{d '{day.isoformat()}'}}"
                for day in (
                    collect_distinct_days(staging.read()) if days is None else days
                )
            ]
            delete_prefix = (
                f"DELETE FROM {self.name} WHERE {self._quoted('list_time')} IN"
            )
            self._execute(
                *[
                    f"{delete_prefix} ({', '.join(batch)})"
                    for batch in batched(date_literals, DAYS_PER_STATEMENT)
                ],
                f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging.name}",
            )

    def overwrite(self, rows: DataFrame) -> None:
        """Materialise ``rows``, then overwrite the table.

        The write is retried on a row count mismatch, since task retries can insert duplicates.
        """
        checkpointed_df = checkpoint(self.as_stored(rows))
        expected_count = checkpointed_df.count()
        for _ in range(MAX_OVERWRITE_ATTEMPTS):
            self._write(checkpointed_df, "overwrite")
            if (
                actual_count := self._aggregate("COUNT(*) AS stored_rows")[0]
            ) == expected_count:
                return
        raise RuntimeError(
            f"table {self.name} holds {actual_count} rows after {expected_count} were written"
        )

    def last_day(self) -> date | None:
        """Return the maximum ``list_time``, pushing the aggregation down so that only one row is transferred."""
        return self._day_range()[1]

    def as_stored(self, rows: DataFrame) -> DataFrame:
        return nullify_non_finite(super().as_stored(rows))

    def _fetch(self, lower_bound: date | None, upper_bound: date | None) -> DataFrame:
        """Read all rows, splitting the date range evenly across JDBC partitions. The bounds do not filter rows."""
        reader = self._reader(self.name)
        if lower_bound and upper_bound and lower_bound < upper_bound:
            reader = reader.options(
                partitionColumn="list_time",
                lowerBound=str(lower_bound),
                upperBound=str(upper_bound),
            )
        df = reader.load()
        return df.select(
            *[df[column.name].cast(column.dataType) for column in self.schema]
        )

    @contextmanager
    def _staged(self, rows: DataFrame) -> Iterator["DatabaseTable"]:
        """Yield a staging table in the same database schema containing exactly ``rows``, and drop it on exit."""
        staging = replace(
            self,
            name=".".join([*self.name.split(".")[:-1], f"staging_{uuid4().hex[:20]}"]),
        )
        staging.create()
        try:
            staging.overwrite(rows)
            yield staging
        finally:
            self._execute(f"DROP TABLE {staging.name}")

    def _execute(self, *statements: str) -> None:
        """Execute statements in one transaction, using the same connection factory as Spark's tasks."""
        jvm = self.spark._jvm
        option_map = {key: str(value) for key, value in self.options.items()} | {
            "dbtable": self.name
        }
        jdbc_options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            jvm.PythonUtils.toScalaMap(option_map)
        )
        with closing(
            self._dialect().createConnectionFactory(jdbc_options).apply(-1)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as jdbc_statement:
                    for sql in statements:
                        jdbc_statement.executeUpdate(sql)
                connection.commit()
            except Exception:
                connection.rollback()
                raise

    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.options["url"]
        )

    def _quoted(self, column: str) -> str:
        return self._dialect().quoteIdentifier(column)

    def _day_range(self) -> Row:
        date_column = self._quoted("list_time")
        return self._aggregate(
            f"MIN({date_column}) AS earliest, MAX({date_column}) AS latest"
        )

    def _aggregate(self, agg_exprs: str) -> Row:
        return (
            self._reader(f"(SELECT {agg_exprs} FROM {self.name}) figures")
            .load()
            .first()
        )

    def _reader(self, source: str) -> DataFrameReader:
        options = {
            "fetchsize": JDBC_BATCH_SIZE,
            "numPartitions": self.connections,
            **self.options,
            "dbtable": source,
        }
        return self.spark.read.format("jdbc").options(**options)

    def _write(self, rows: DataFrame, mode: str) -> None:
        options = {
            "batchsize": JDBC_BATCH_SIZE,
            "numPartitions": self.connections,
            **self.options,
        }
        rows.write.format("jdbc").options(**options).option("dbtable", self.name).mode(
            mode
        ).save()


def in_memory_database_options(spark: SparkSession) -> dict[str, str]:
    """Return JDBC options for a new in-memory Derby database in Spark's JVM, to test exports without a server."""
    if not is_local_mode(spark):
        raise ValueError(
            "executors in other processes can't see an in-memory database; give a JDBC url"
        )
    # Prevent Derby from writing a log file to the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return {"url": f"jdbc:derby:memory:trial{uuid4().hex};create=true"}


def get_conf_by_prefix(spark: SparkSession, prefix: str) -> dict[str, str]:
    return {
        key.removeprefix(prefix): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(prefix)
    }


def get_session_tables(
    spark: SparkSession, **schemas: StructType
) -> list[DatabaseTable]:
    """Return tables in the session's configured database, falling back to a new in-memory database.

    Tables without a configured name get one that is unique to this run. Missing tables are created.
    """
    options, table_names = get_conf_by_prefix(
        spark, DATABASE_CONF_PREFIX
    ), get_conf_by_prefix(spark, TABLE_CONF_PREFIX)
    options, run_id = options or in_memory_database_options(spark), uuid4().hex[:8]
    tables = [
        DatabaseTable(
            spark,
            schema,
            table_names.get(logical_name, f"{logical_name}_{run_id}"),
            options,
        )
        for logical_name, schema in schemas.items()
    ]
    for table in tables:
        table.create()
    return tables
