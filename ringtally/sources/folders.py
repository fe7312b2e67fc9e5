"""Working directories on shared storage that survives executor loss."""

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    Only local sessions may omit the setting and fall back to a temporary directory. On a cluster,
    that directory would not be shared between nodes.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        return _local_temp_folder()
    return checkpoint_dir


@cache
def _local_temp_folder() -> str:
    return f"file://{tempfile.mkdtemp(prefix='ringtally-')}"


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimiser recognises as an empty relation."""
    return spark.range(1).select(F.inline(F.array(F.lit(None).cast(schema)))).limit(0)


class Storage:
    """Wraps the Hadoop FileSystem of ``path`` for operations that Spark's API lacks."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._files.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether the path is a file."""
        return self._files.isFile(self._path(path))

    def names(self, directory: str) -> list[str]:
        """List the names of a directory's immediate children. A missing directory has none."""
        if not self.exists(directory):
            return []
        apache = self._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._path(directory))
        )
        if not len(paths):
            return []
        # Fetch all paths as a single string, "{a/x,a/y}", to avoid JVM round trips for each path.
        listing = apache.commons.lang3.ArrayUtils.toString(paths)
        return f",{listing[1:-1]}".split(f",{paths[0].getParent().toString()}/")[1:]

    def make_folders(self, *directories: str) -> None:
        """Create the directories if they do not exist."""
        for directory in directories:
            self._files.mkdirs(self._path(directory))

    def create(self, path: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not exist."""
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")


def read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the Parquet dataset at ``path``, or return an empty DataFrame if it does not exist."""
    if Storage(spark, path).exists(path):
        return spark.read.schema(schema).parquet(path)
    return empty_dataframe(spark, schema)


def write_new(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows as Parquet and read them back. The path must not already exist."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to shared storage to truncate lineage in a way that survives executor loss.

    Unlike a checkpoint, a written table also gives Spark accurate size statistics. Propagated
    estimates multiply with every join in a loop, until query planning itself stalls.
    """
    return write_new(rows, new_work_folder(rows.sparkSession, "step"))
