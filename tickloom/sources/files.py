"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from contextlib import closing
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file or directory on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        return self._system.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM, since one Py4J call per entry would take seconds in a large directory.
        jvm = self.spark._jvm
        statuses = self._system.listStatus(self._path)
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def modified_ms(self) -> int:
        """Return the file's modification time in epoch milliseconds."""
        return self._system.getFileStatus(self._path).getModificationTime()

    def move(self, target: "Location", modified_ms: int) -> None:
        """Set the file's modification time, then move it to ``target``, which must not exist."""
        self._system.setTimes(self._path, modified_ms, -1)
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def open(self) -> closing[JavaObject]:
        """Open the file as a Java input stream, for use in a ``with`` statement."""
        return closing(self._system.open(self._path))

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        with self.open() as stream:
            return bytes(stream.readAllBytes()).decode()


class Draft(Location):
    """A staging path with a unique random name. Only staging paths support deletion, which protects other files."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(spark, f"{parent_dir.rstrip('/')}/{self.name}")

    @classmethod
    def beside(cls, target: Location) -> "Draft":
        """Return a hidden staging path in the same directory as ``target``."""
        return cls(
            target.spark,
            target._system.makeQualified(target._path).getParent().toString(),
            "_draft",
        )

    def create(self) -> closing[JavaObject]:
        """Create the file and return its Java output stream, for use in a ``with`` statement."""
        return closing(self._system.create(self._path, False))

    def publish(self, target: Location) -> None:
        """Publish the staged file atomically by renaming it to ``target``.

        If ``target`` exists, leave it unchanged, delete the staged file and raise ``FileExistsError``.
        """
        if target.exists() or not self._system.rename(self._path, target._path):
            self.discard()
            raise (
                FileExistsError(target.path)
                if target.exists()
                else OSError(f"could not create {target.path}")
            )
        self.path, self._path = target.path, target._path

    def discard(self) -> None:
        """Delete this path recursively."""
        self._system.delete(self._path, True)

    def discard_on_exit(self) -> None:
        """Mark this path for deletion when the application exits."""
        self._system.deleteOnExit(self._path)
