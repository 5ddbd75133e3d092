"""Bucketed Parquet tables for shuffle-free joins and aggregations on the bucket key."""

import threading
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# The catalog is shared by all sessions in an application.
_NAMING_LOCK = threading.Lock()


class BucketSpec(NamedTuple):
    """A layout of `files` buckets, hashed on `key` and each sorted by `key` and `then_by`."""

    key: str
    files: int
    then_by: Sequence[str] = ()

    def write(self, df: DataFrame, path: str) -> None:
        """Write bucketed Parquet files to a new directory.

        Bucketed writes require a table, so this uses an external staging table. Dropping it leaves
        the files in place.
        """
        staging_table = f"horma_draft_{uuid.uuid4().hex}"
        # Partitions and buckets use the same hash, so each task writes exactly one bucket.
        writer = df.repartition(self.files, self.key).write.bucketBy(
            self.files, self.key
        )
        writer.sortBy(self.key, *self.then_by).saveAsTable(
            staging_table, "parquet", path=path
        )
        df.sparkSession.sql(f"DROP TABLE {staging_table}")

    def name(
        self, spark: SparkSession, name: str, schema: StructType, path: str
    ) -> DataFrame:
        """Register the bucketed files at `path` as an external table and return it.

        Replaces an existing external table of the same name without deleting any files. Refuses to
        replace a managed table, since dropping it would delete its data.
        """
        with _NAMING_LOCK:
            if spark.catalog.tableExists(name):
                if spark.catalog.getTable(name).tableType != "EXTERNAL":
                    raise ValueError(
                        f"{name} is a view or a managed table; drop it yourself."
                    )
                spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
            spark.sql(
                f"""
                CREATE TABLE IDENTIFIER(:name) ({schema.toDDL()}) USING parquet
                CLUSTERED BY ({self.key}) SORTED BY ({", ".join([self.key, *self.then_by])})
                INTO {self.files} BUCKETS LOCATION :path
                """,
                {"name": name, "path": path},
            )
            return spark.table(name)
