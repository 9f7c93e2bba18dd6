"""Directory operations for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession

# Spark writes this marker last, so its presence means the table is complete.
SUCCESS_MARKER = "_SUCCESS"
# Writer option that enables the marker even if the cluster configuration disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class Folder:
    """A directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._jvm = spark._jvm
        self._make_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._make_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def holds(self, name: str) -> bool:
        return self._files.exists(self._make_path(self._path, name))

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or [] if the directory does not exist."""
        if not self.exists():
            return []
        # Join the paths in the JVM, since iterating a Java array costs a Py4J call per element.
        statuses = self._files.listStatus(self._path)
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def create(self) -> None:
        if not self._files.mkdirs(self._path):
            raise OSError(f"cannot create {self._path}")

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories this application created."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Delete the directory on exit. Use only on directories this application created."""
        self._files.deleteOnExit(self._path)

    def move_to(self, target: "Folder") -> None:
        """Move the directory to `target`, which must not already exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self._path} to {target._path}")

    def sibling(self, purpose: str) -> "Folder":
        """Return a unique hidden sibling path that Spark readers ignore."""
        path = self._files.makeQualified(self._path)
        name = f"_{path.getName()}.{purpose}-{uuid.uuid4().hex}"
        return Folder(self._spark, self._make_path(path.getParent(), name).toString())

    def read_text(self, name: str) -> str:
        """Read a small text file from the directory."""
        stream = self._files.open(self._make_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def mount_point(self) -> str | None:
        """Return the directory's local path, or None if its URI scheme is not `file`."""
        uri = self._files.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None
