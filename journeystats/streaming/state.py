"""Where streaming jobs keep their state."""

from pyspark.sql import SparkSession

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def with_rocksdb(spark: SparkSession) -> SparkSession:
    """A session whose streaming queries keep their state in RocksDB, outside the executors' heaps; ``spark`` stays as it is."""
    own = spark.newSession()
    # A new session starts from the application's defaults. Every partition of the state is a database with its own files.
    own.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    own.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    # A batch then stores its changes alone; whole copies of the state are stored now and then, beside the batches.
    own.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    return own
