"""Session settings that the jobs rely on.

Every job works on any SparkSession, but a few settings matter for speed and
for exact results:

- ``spark.sql.session.timeZone=UTC`` for readable timestamps; day buckets
  are computed as UTC calendar days whatever the zone.
- Adaptive query execution with skew-join splitting, so that a hub page that
  receives a large share of all links does not land in one task.
- ``spark.sql.codegen.hugeMethodLimit=8000``: a stage whose fused
  whole-stage method would be too large for the JVM's JIT compiler (which
  then runs it interpreted, many times slower) is compiled as separate small
  methods instead.
- RocksDB state store for streaming aggregates, whose state (one entry per
  page or per day and page) can outgrow executor memory.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings applied by configure_session when the session has not set them.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Defaults that Spark ships with; a value equal to these counts as "not set".
_SPARK_DEFAULTS = {
    "spark.sql.codegen.hugeMethodLimit": "65535",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the recommended runtime settings that the session leaves at
    Spark's defaults. Values the user set explicitly are kept."""
    for key, value in RECOMMENDED_CONF.items():
        current = spark.conf.get(key, None)
        if current is None or current == _SPARK_DEFAULTS.get(key):
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "lodestar",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A SparkSession with the recommended settings.

    On a cluster leave ``master`` unset so that spark-submit decides, and size
    ``shuffle_partitions`` to the data (about 128 MB per partition)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return configure_session(builder.getOrCreate())
