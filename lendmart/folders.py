"""Directory utilities for any file system that Spark can write to."""

from __future__ import annotations

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


class Folder:
    """Thin wrapper around the session's Hadoop FileSystem API for a single directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def names(self) -> list[str]:
        """Return the entry names, or an empty list if the folder does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        statuses = fs.listStatus(path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        if not len(paths):
            return []
        # Fetch the listing as a single "{path,path}" string to avoid a Py4J call per entry.
        prefix = f",{paths[0].getParent().toString()}/"
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return f",{listing[1:-1]}".split(prefix)[1:]

    def create_file(self, name: str, text: str = "") -> None:
        """Create a small text file, failing if it already exists."""
        fs, path = (self / name)._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_file(self, name: str) -> str:
        fs, path = (self / name)._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def note(self, key: str) -> str | None:
        """Return the marker file value that `leave_note` stored for `key`, or None."""
        prefix = f"_{key}."
        return next(
            (n.removeprefix(prefix) for n in self.names() if n.startswith(prefix)), None
        )

    def leave_note(self, key: str, value: object) -> None:
        """Store a short value in the name of a hidden marker file, so the write is atomic."""
        self.create_file(f"_{key}.{value}")

    def _resolve(self):
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)


class ScratchFolder(Folder):
    """A new folder under `spark.checkpoint.dir`, which every executor can reach.

    It is removed when the Spark application ends, or earlier if used in a `with` block.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(
            spark, f"{_get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        )
        self._file_system, self._own_path = self._resolve()
        self._file_system.mkdirs(self._own_path)
        self._file_system.deleteOnExit(self._own_path)

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *_) -> None:
        self._file_system.cancelDeleteOnExit(self._own_path)
        self._file_system.delete(self._own_path, True)


def materialize(df: DataFrame, label: str, scratch: Folder | None = None) -> DataFrame:
    """Write `df` to shared storage and read it back, so the result survives executor loss."""
    spark = df.sparkSession
    path = ((scratch or ScratchFolder(spark, "rows")) / label).path
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _create_local_temp_dir()


@cache
def _create_local_temp_dir() -> str:
    return "file:" + tempfile.mkdtemp(prefix="lendmart-")
