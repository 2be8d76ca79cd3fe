"""Session helpers: a local session for tests and command-line runs, and the shared output folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(master: str = "local[*]", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(master)
        .appName("sectorscope")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """All dates in the data are UTC; pin the session time zone so day boundaries agree."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables and streaming checkpoints below it, so that the output
    survives the loss of any executor. It is never a machine-local default: when the
    setting is missing the caller must provide one.
    """
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return conf
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder before running jobs"
    )


def output_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and streaming state, the same in every session.

    It is ``spark.sectorscope.output.dir`` if the session sets it, else the configured checkpoint folder. The
    checkpoint folder that Spark reports has a new random name in each session, so the folder above is used.
    """
    chosen = spark.conf.get("spark.sectorscope.output.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return (chosen or checkpoint_root(spark).rstrip("/").rpartition("/")[0]).rstrip("/")


def run_folder(spark: SparkSession, job: str, run_key: str | None = None) -> str:
    """A folder for one job below the output root.

    With a ``run_key`` the folder is the same in every session, so a later run finds the tables and the
    streaming state that earlier ones left; without one every call gets a fresh folder.
    """
    key = run_key or uuid.uuid4().hex
    return f"{output_root(spark)}/sectorscope/{job}/{key}"


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in Python workers (pandas UDFs, ``mapInPandas``).

    The package is zipped in memory, written once per session under the shared checkpoint root
    and added with ``addPyFile``, which distributes it to every executor.
    """
    import io
    import os
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    target = f"{checkpoint_root(spark).rstrip('/')}/sectorscope-lib/{app}-{uuid.uuid4().hex[:8]}.zip"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(path, False)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
