"""Session settings and shared storage locations.

The library never creates a session on its own; callers (a scheduler, a notebook,
the tests) build it and may apply :data:`RECOMMENDED_CONF`. Jobs that persist
tables or streaming checkpoints place them under the cluster's shared checkpoint
folder, read from ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution (runtime broadcast of
# measured-small sides, skew-join splitting, partition coalescing), UTC wall clock.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # remove checkpoint files of intermediate results once they are no longer referenced
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app: str = "embudo", conf: dict | None = None) -> SparkSession:
    """Builds a session with :data:`RECOMMENDED_CONF` plus ``conf`` (for tests and local runs)."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables, named by ``spark.checkpoint.dir``.

    On a cluster the setting is required. A local-mode session without it (a notebook, a
    test) gets a fresh folder of its own in the machine's temporary directory, which is also
    registered as the context's checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that checkpoint or write tables need a "
                           "folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="embudo-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def ensure_checkpoints(spark: SparkSession) -> None:
    """Makes sure ``DataFrame.checkpoint`` has a reliable folder (see :func:`checkpoint_root`)."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)


def work_path(spark: SparkSession, job: str, *parts: str) -> str:
    """A stable location for ``job`` under the checkpoint folder.

    ``parts`` (typically the input root) are hashed into the path so that the same
    job over different inputs never shares a table or a streaming checkpoint, while a
    re-run over the same input finds its earlier state again.
    """
    tag = hashlib.sha1("|".join(str(p) for p in parts).encode()).hexdigest()[:12] if parts else "default"
    return f"{checkpoint_root(spark)}/embudo/{job}/{tag}"


def materialise(df):
    """Computes ``df`` once and stores it as a reliable checkpoint in the shared folder.

    Used for intermediate results that several branches of one job read (each branch would
    otherwise recompute them from the raw tables, since column pruning makes the branches'
    plans differ and defeats exchange reuse). The checkpoint also cuts the lineage, so a lost
    executor recomputes nothing upstream of it.
    """
    ensure_checkpoints(df.sparkSession)
    return df.checkpoint(eager=True)
