"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.name = self.path.rpartition("/")[2]

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def hadoop(self) -> tuple:
        """Return the Hadoop `FileSystem` and `Path` JVM objects for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        """Return whether this path exists."""
        file_system, path = self.hadoop()
        return file_system.exists(path)

    def children(self) -> list[Location]:
        """List the entries visible to Spark, sorted by name; empty if the directory is missing."""
        return [self / name for name in sorted(self._listing())]

    def file_sizes(self) -> list[int]:
        """Return the sizes in bytes of the entries listed by `children`."""
        return [status.getLen() for status in self._listing().values()]

    def read_text(self) -> str:
        """Read the contents of a small text file."""
        file_system, path = self.hadoop()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_file = Location(
            self.spark, f"{self.path.removesuffix(self.name)}.{uuid4().hex}"
        )
        temp_file.write_text(text)
        temp_file.move_to(self)

    def write_text(self, text: str) -> None:
        """Write or overwrite a small text file. Not atomic: an interruption can leave a partial file."""
        file_system, path = self.hadoop()
        stream = file_system.create(path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Rename this file. The target must not exist."""
        file_system, source = self.hadoop()
        _, destination = target.hadoop()
        file_system.mkdirs(destination.getParent())
        if target.exists() or not file_system.rename(source, destination):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def _listing(self) -> dict:
        file_system, path = self.hadoop()
        statuses = file_system.listStatus(path) if file_system.exists(path) else []
        entries = ((status.getPath().getName(), status) for status in statuses)
        return {
            name: status for name, status in entries if not name.startswith(("_", "."))
        }
