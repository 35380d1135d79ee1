"""Session settings the matching jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings that change results, applied to every session the jobs use.
REQUIRED_CONF = {
    # All timestamps are UTC; dates and hours are taken in UTC.
    "spark.sql.session.timeZone": "UTC",
    # JSON payloads may repeat a key; the last occurrence wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings that only affect speed.
TUNING_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings that results depend on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def build(master: str = "local[*]", app_name: str = "catalogmatch", **extra: str) -> SparkSession:
    """Create or reuse a session with the required and tuning settings."""
    builder = SparkSession.builder.master(master).appName(app_name).config("spark.ui.enabled", "false")
    for key, value in {**REQUIRED_CONF, **TUNING_CONF, **extra}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    ship_package(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The application's folder for checkpoints and job state, set up once.

    It lies in the folder that ``spark.checkpoint.dir`` names. A cluster must
    set that, as its executors share no local folder; a local session without
    it gets a fresh local folder.
    """
    import tempfile

    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not context.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            root = tempfile.mkdtemp(prefix="catalogmatch-")
        context.setCheckpointDir(root)
    return context.getCheckpointDir().rstrip("/")


#: Folders that this process has named and may therefore delete.
_own_folders: set[str] = set()


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder."""
    import uuid

    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    _own_folders.add(path)
    return path


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder from :func:`new_folder` that nothing reads any more."""
    if path not in _own_folders:
        raise ValueError(f"not a folder made by this run: {path}")
    _own_folders.discard(path)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Pandas UDFs are pickled by reference to their module, so every executor
    must be able to import ``catalogmatch``; the package is zipped and added
    with ``addPyFile``, which distributes it to the executors.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _shipped:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    folder = tempfile.mkdtemp(prefix="catalogmatch-pkg-")
    path = os.path.join(folder, "catalogmatch.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, files in os.walk(package_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(dirpath, f)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(path)
    _shipped.add(app)
