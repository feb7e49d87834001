"""Spark session settings and the shared folder that jobs write to.

Jobs never pick a machine-local temporary folder: anything they persist
(warehouse layers, stream checkpoints, lineage cuts) goes below the shared
folder the cluster names in ``spark.checkpoint.dir``, unless the caller passes
an explicit destination.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings this library relies on; a cluster config may override the sizes.
#
# Sizing for a large cluster: set spark.sql.shuffle.partitions to roughly the
# largest shuffle (the lap-time de-duplication moves about the typed lap table)
# divided by 200 MB, and let AQE coalesce small partitions towards the advisory
# size.  Broadcasts stay under the auto-broadcast threshold, which Spark checks
# against measured sizes at run time when AQE is on.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "10m",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "pitlane", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (set in the session)."""
    directory = spark.conf.get("spark.checkpoint.dir", None)
    if not directory:
        directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder on shared storage, "
            "or pass an explicit output location to the job"
        )
    return directory.rstrip("/")


def source_token(source: str) -> str:
    """Short stable token naming outputs derived from one source folder."""
    return hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]


def default_location(spark: SparkSession, kind: str, source: str) -> str:
    """Deterministic folder below the shared folder for outputs built from ``source``.

    The same source always maps to the same folder, so a rerun overwrites the
    tables of an earlier (possibly interrupted) run instead of adding new ones.
    """
    return f"{shared_dir(spark)}/pitlane/{kind}/{source_token(source)}"
