"""Directory metadata via the Hadoop FileSystem API, so that any path Spark can read works."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. Lists, reads, writes and renames, but never deletes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._entry().getFileSystem(hadoop_conf)

    def _entry(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    def holds(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._files.exists(self._entry(name))

    def names(self, subdir: str = "") -> list[str]:
        """List the sorted entry names of the directory or `subdir`; empty if it does not exist."""
        if not self.holds(subdir):
            return []
        entries = self._files.listStatus(self._entry(subdir))
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self, name: str) -> int:
        """Return the size of a file in bytes."""
        return self._files.getFileStatus(self._entry(name)).getLen()

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._files.globStatus(self._entry(pattern)) or ())

    def note(self, name: str, text: str) -> None:
        """Atomically create a small text file via a temporary file. The target must not exist."""
        temp_name = f"{name}.{uuid4().hex}"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def read_note(self, name: str) -> str | None:
        """Return the contents of a small text file, or None if it does not exist."""
        if not self.holds(name):
            return None
        stream = self._files.open(self._entry(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the target exists. Atomic if the file system's rename is."""
        if self.holds(new_name):
            raise FileExistsError(f"{self.path} already holds {new_name}")
        if not self._files.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")
