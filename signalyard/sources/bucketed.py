"""Session catalog tables that are partitioned by day and bucketed by key.

Rows with the same key map to the same bucket across all days and loads, so grouping or joining on
that key does not shuffle the stored data.
"""

import hashlib
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from signalyard.session import partitioned_write_settings
from signalyard.sources.files import FileSystem

_BUCKETS_DIR_PREFIX = "buckets-"


class BucketedTable:
    """A bucketed table at ``path`` with the ``schema`` columns and a string partition column ``day``.

    The table is external and its directory name encodes the bucket count, so any session can
    register it. A new table uses ``buckets``, which defaults to the number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        buckets: int | None = None,
    ):
        fs = FileSystem(spark.sparkContext, path)
        default_dir_name = f"{_BUCKETS_DIR_PREFIX}{buckets or spark.conf.get('spark.sql.shuffle.partitions')}"
        dir_name = next(
            (name for name in fs.names(path) if name.startswith(_BUCKETS_DIR_PREFIX)),
            default_dir_name,
        )
        fs.make_folder(f"{path}/{dir_name}")
        location = fs.qualified(f"{path}/{dir_name}")
        self._spark, self._key = spark, key
        self._buckets = int(dir_name.removeprefix(_BUCKETS_DIR_PREFIX))
        self._name = f"signalyard_{hashlib.sha256(location.encode()).hexdigest()[:24]}"
        bucket_columns = ", ".join(key)
        spark.sql(
            f"""
            CREATE TABLE IF NOT EXISTS {self._name} ({schema}, day string) USING parquet
            PARTITIONED BY (day) CLUSTERED BY ({bucket_columns}) SORTED BY ({bucket_columns})
            INTO {self._buckets} BUCKETS LOCATION :location
            """,
            {"location": location},
        )
        spark.catalog.recoverPartitions(self._name)

    def append(self, df: DataFrame) -> None:
        """Append ``df``, writing one file per day and bucket."""
        bucketed_df = df.select(self.read().columns).repartition(
            self._buckets, *self._key
        )
        with partitioned_write_settings(self._spark):
            bucketed_df.write.insertInto(self._name)

    def days(self) -> list[str]:
        partitions = self._spark.sql(f"SHOW PARTITIONS {self._name}").collect()
        return sorted(name.removeprefix("day=") for (name,) in partitions)

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read ``days`` (all by default). Other partitions are pruned before file listing."""
        df = self._spark.table(self._name)
        return df if days is None else df.filter(col("day").isin(list(days)))
