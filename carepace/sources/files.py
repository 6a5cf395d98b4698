"""A minimal Hadoop FileSystem wrapper for the warehouse. It never deletes files."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. The path does not have to exist."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._as_sequence = getattr(spark._jvm, "scala.Predef").genericWrapArray
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def names(self, subpath: str = "") -> list[str]:
        """Return the sorted entry names in this directory, or in ``subpath`` if given."""
        if not self.has(subpath):
            return []
        # Concatenate the paths in the JVM to avoid a Py4J call per entry.
        listing = self._as_sequence(
            self._paths_of(self._system.listStatus(self._at(subpath)))
        ).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.split("\n") if path)

    def has(self, subpath: str) -> bool:
        return self._system.exists(self._at(subpath))

    def read_text(self, subpath: str) -> str:
        with closing(self._system.open(self._at(subpath))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, subpath: str, text: str) -> None:
        """Write ``text`` to a new file, failing if the file already exists."""
        with closing(self._system.create(self._at(subpath), False)) as stream:
            stream.write(text.encode())

    def _at(self, subpath: str):
        return self._hadoop_path(f"{self.path}/{subpath}")
