"""Registration of stored tables in the Spark catalog so that they can be queried with SQL."""

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession

from kilocast.sources.folders import Folder
from kilocast.sources.stored import StoredTable

FOLDER_PROPERTY = "kilocast.folder"


def validate_name(name: str) -> str:
    """Return ``name`` if it is a safe SQL identifier and folder name; otherwise raise ``ValueError``."""
    if not re.fullmatch(r"\w+", name, flags=re.ASCII):
        raise ValueError(
            f"A name may hold only letters, digits and underscores: {name!r}"
        )
    return name


class Namespace:
    """A catalog database, created if absent, whose tables are stored under ``location``.

    Each table is external, so the catalog never deletes its files, and its partitions are the commits of
    a :class:`StoredTable`. A load becomes visible only after its files are fully written, and a table missing
    from the catalog is re-registered from its files. The default ``name`` is derived from a hash of the location.
    """

    def __init__(self, spark: SparkSession, location: str, name: str | None = None):
        self._spark = spark
        self._location = Folder(spark, location).location
        self.name = validate_name(
            name or f"demand_{hashlib.sha256(self._location.encode()).hexdigest()[:16]}"
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION {_quote_sql_string(self._location)}"
        )

    def exists(self, table: str) -> bool:
        """Return whether the table exists in storage."""
        return self._stored(table).exists()

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._check_columns(table, df)
        self._register(table, self._stored(table).replace(df))

    def append(self, table: str, df: DataFrame) -> None:
        """Atomically append ``df`` to the table."""
        self._check_columns(table, df)
        self._register(table, self._stored(table).append(df))

    def table(self, table: str) -> DataFrame:
        """Read the table through the catalog, first syncing any commits an interrupted load left unregistered."""
        self._register(table, self._stored(table))
        return self._read(table)

    def _read(self, table: str) -> DataFrame:
        return self._spark.table(self._qualified(table)).drop("generation", "commit")

    def _stored(self, table: str) -> StoredTable:
        return StoredTable(self._spark, f"{self._location}/{validate_name(table)}")

    def _qualified(self, table: str) -> str:
        return f"`{self.name}`.`{validate_name(table)}`"

    def _check_columns(self, table: str, df: DataFrame) -> None:
        name = self._qualified(table)
        if (
            self._spark.catalog.tableExists(name)
            and self._read(table).dtypes != df.dtypes
        ):
            raise ValueError(
                f"Table {name} has other columns than the rows to load; use another name"
            )

    def _register(self, table: str, stored_table: StoredTable) -> None:
        name = self._qualified(table)
        root = f"{self._location}/{table}"
        if not self._spark.catalog.tableExists(name):
            columns_ddl = stored_table.schema().toDDL()
            self._spark.sql(
                f"CREATE TABLE {name} ({columns_ddl}, generation int, commit int) USING parquet"
                f" PARTITIONED BY (generation, commit) LOCATION {_quote_sql_string(root)}"
                f" TBLPROPERTIES ('{FOLDER_PROPERTY}' = {_quote_sql_string(root)})"
            )
        elif (
            self._spark.sql(f"SHOW TBLPROPERTIES {name} ('{FOLDER_PROPERTY}')")
            .first()
            .value
            != root
        ):
            raise ValueError(
                f"Table {name} exists and does not lie at {root}; use another namespace"
            )
        registered = {
            row.partition
            for row in self._spark.sql(f"SHOW PARTITIONS {name}").collect()
        }
        committed = {
            folder.removeprefix(f"{root}/") for folder in stored_table.commits()
        }
        if registered - committed:
            self._spark.sql(
                f"ALTER TABLE {name} DROP {', '.join(map(_partition, registered - committed))}"
            )
        if committed - registered:
            self._spark.sql(
                f"ALTER TABLE {name} ADD {' '.join(map(_partition, committed - registered))}"
            )


def _partition(folder: str) -> str:
    return f"PARTITION ({folder.replace('/', ', ')})"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
