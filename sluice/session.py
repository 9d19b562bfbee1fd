"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job needs for correct results: instants are interpreted and rendered in
# UTC, and Parquet timestamps are written as INT64 micros so row-group statistics can skip.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A repeated key keeps its last value; without this the whole document would be lost.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings for scale: adaptive execution re-plans joins from runtime sizes (a join side is
# broadcast only when its measured shuffle output is under the threshold), coalesces small
# shuffle partitions and splits skewed ones (a box or user may hold a large share of rows).
# Streams keep their keyed state in RocksDB, on disk, as it outgrows an executor's memory.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session, and ship the package's
    Python code (pandas UDFs, the API data source) to Python workers by value, so they
    run where the package is not installed."""
    for key, value in {**SCALE_CONF, **REQUIRED_CONF}.items():
        spark.conf.set(key, value)
    ship_by_value()
    return spark


def ship_by_value() -> None:
    import sys

    from pyspark import cloudpickle

    package = sys.modules[__name__.split(".")[0]]
    if package.__name__ not in cloudpickle.cloudpickle._PICKLE_BY_VALUE_MODULES:
        cloudpickle.register_pickle_by_value(package)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Every executor must reach it, so it is never a machine-local temporary folder;
    it is read from the session and must be set by whoever starts the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    # A folder given to SparkContext.setCheckpointDir (the static setting is unset).
    given = spark.sparkContext.getCheckpointDir()
    if not given:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return given.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/sluice/{name}/{uuid.uuid4().hex}"
