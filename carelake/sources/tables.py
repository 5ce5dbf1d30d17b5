"""Reading input tables and writing result tables.

Input tables are Parquet files named ``<name>.parquet`` under a base folder.
Result tables are written as Parquet under an output root that lives in the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), so written
tables survive executor loss and cut long lineages.  Every write of a table makes
a new build in a folder of its own: results read from earlier builds stay readable,
and a write that fails leaves them as they were.  A local session without a
checkpoint folder gets a private temporary one; a cluster session must name
one.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import time
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_SETTING = "carelake.output.dir"

# The last build of each derived table of this process: the state of its inputs, and its folder.
_builds: dict[tuple[str, str], tuple[str, str]] = {}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Uses the session's checkpoint folder.  Only a local session may fall back
    to a fresh temporary folder, which is then registered as its checkpoint
    folder so that ``DataFrame.checkpoint`` works too.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor shares"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="carelake-checkpoints-"))
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Where result tables are written: ``carelake.output.dir`` or the checkpoint folder."""
    configured = spark.conf.get(OUTPUT_DIR_SETTING, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/tables"


def location_for(spark: SparkSession, area: str, base_dir: str) -> str:
    """A stable output folder for results derived from the inputs in ``base_dir``."""
    digest = hashlib.sha1(base_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark)}/{area}_{digest}"


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system of ``path``, and the path as it wants it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def new_build(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> str:
    """Write ``df`` as the newest build of the table ``path``; returns the build's folder."""
    build = f"{path}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.partitionBy(*partition_by).parquet(build, compression="zstd")
    return build


def write_parquet(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> DataFrame:
    """Write ``df`` as the newest build of the table ``path`` and return it read back."""
    return df.sparkSession.read.parquet(new_build(df, path, partition_by))


def complete_builds(spark: SparkSession, path: str) -> list[str]:
    """Folders of all complete builds of the table ``path``, which may hold wildcards."""
    system, done = _file_system(spark, f"{path}/*/_SUCCESS")
    return [found.getPath().getParent().toString() for found in system.globStatus(done) or []]


def write_text_version(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` as the newest version in the folder ``path``; readers see it whole or not at all."""
    name = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    system, hidden = _file_system(spark, f"{path}/.{name}")
    _, final = _file_system(spark, f"{path}/{name}.json")
    stream = system.create(hidden, False)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()
    if not system.rename(hidden, final):
        raise OSError(f"{final} could not be written")


def read_newest_text(spark: SparkSession, path: str) -> str | None:
    """The newest version that ``write_text_version`` wrote to the folder ``path``, or None."""
    system, pattern = _file_system(spark, f"{path}/*.json")
    versions = [found.getPath() for found in system.globStatus(pattern) or []]
    if not versions:
        return None
    stream = system.open(max(versions, key=lambda found: found.getName()))
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def read_newest(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete build of the table ``path``."""
    builds = complete_builds(spark, path)
    if not builds:
        raise FileNotFoundError(f"{path} has no complete build")
    return spark.read.parquet(max(builds))


def input_state(spark: SparkSession, base_dir: str, names: Iterable[str]) -> str:
    """Digest of the files of input tables: their paths, lengths and modification times."""
    digest, folders = hashlib.sha1(), [f"{base_dir.rstrip('/')}/{name}.parquet" for name in names]
    while folders:
        system, path = _file_system(spark, folders.pop())
        # One call per folder, however many files it holds.
        listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(system.listStatus(path))
        digest.update(re.sub(r"access_time=[0-9]+", "", listing).encode("utf-8"))
        folders += re.findall(r"path=([^;]*); isDirectory=true", listing)
    return digest.hexdigest()


def derived_table(
    spark: SparkSession,
    base_dir: str,
    inputs: Iterable[str],
    path: str,
    build: Callable[[], DataFrame],
    partition_by: Iterable[str] = (),
) -> DataFrame:
    """The table ``path``, built anew whenever a file of its input tables has changed.

    While the inputs stay as they are, an application builds the table once.
    """
    key, state = (spark.sparkContext.applicationId, path), input_state(spark, base_dir, inputs)
    if _builds.get(key, ("", ""))[0] != state:
        _builds[key] = (state, new_build(build(), path, partition_by))
    return spark.read.parquet(_builds[key][1])
