"""Small-file I/O and directory listings on any Hadoop-compatible file system available to the session."""

import re
from collections.abc import Iterable

from pyspark.sql import SparkSession


class Folder:
    """A directory at any Spark-supported path, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._java("org.apache.hadoop.fs.Path")(path)
        self._settings = spark._jsc.hadoopConfiguration()
        self._files = self._path.getFileSystem(self._settings)
        self._made_here = False

    def qualified(self) -> str:
        """Return the directory's fully qualified URI."""
        return self._files.makeQualified(self._path).toString()

    def names(self, pattern: str = "*") -> list[str]:
        """Return sorted relative paths matching the glob `pattern`, or an empty list if the directory is missing."""
        escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", self._path.toString())
        statuses = self._files.globStatus(
            self._java("org.apache.hadoop.fs.Path")(f"{escaped_path}/{pattern}")
        )
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Fetch the paths as one string, since iterating over a Java array takes several Py4J calls per element.
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        return sorted(
            "/".join(path.split("/")[-1 - pattern.count("/") :])
            for path in listing.splitlines()
        )

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small text file, or None if it doesn't exist."""
        if not self._files.exists(self._child(name)):
            return None
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file atomically using Spark's streaming checkpoint file manager."""
        self._files.mkdirs(self._path)
        manager = self._java(
            "org.apache.spark.sql.execution.streaming.checkpointing.CheckpointFileManager"
        )
        stream = manager.create(self._path, self._settings).createAtomic(
            self._child(name), True
        )
        stream.write(text.encode())
        stream.close()

    def move(self, names: Iterable[str], target: "Folder") -> None:
        """Move files to `target`, preserving their relative paths."""
        for name in names:
            self._files.mkdirs(target._child(name).getParent())
            if not self._files.rename(self._child(name), target._child(name)):
                raise OSError(f"{name} could not be moved to {target._path.toString()}")

    def create(self, temporary: bool = False) -> None:
        """Create the directory, failing if it exists. If `temporary`, delete it when the Spark application exits."""
        if self._files.exists(self._path):
            raise FileExistsError(self._path.toString())
        self._files.mkdirs(self._path)
        if temporary:
            self._files.deleteOnExit(self._path)
        self._made_here = True

    def release(self) -> None:
        """Recursively delete the directory, which must have been created by this instance."""
        if not self._made_here:
            raise PermissionError(f"{self._path.toString()} was not created here")
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

    def _child(self, name: str):
        return self._java("org.apache.hadoop.fs.Path")(self._path, name)

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)
