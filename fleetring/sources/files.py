"""File operations missing from the DataFrame API, for any file system that Spark can write to."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. Names passed to its methods are relative paths."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._entry("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _entry(self, name: str):
        return self._path_type(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the folder's fully qualified URI, which doesn't depend on the working directory."""
        return self._fs.makeQualified(self._entry("")).toString()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._entry(name))

    def names(self, subfolder: str = "") -> list[str]:
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._entry(subfolder))
        ]

    def n_bytes(self) -> int:
        return self._fs.getContentSummary(self._entry("")).getLength()

    def make(self, name: str = "") -> None:
        self._fs.mkdirs(self._entry(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder atomically. Raises ``FileExistsError`` rather than overwriting the target."""
        if self.exists(new_name) or not self._fs.rename(
            self._entry(name), self._entry(new_name)
        ):
            raise FileExistsError(f"cannot create {self.path}/{new_name}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically, so readers never see a partial write."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)


class TemporaryFolder(Folder):
    """A new, uniquely named folder that is deleted on ``discard`` or when the application exits.

    These are the only folders that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/fleetring-{uuid.uuid4().hex}")
        self.make()
        self._fs.deleteOnExit(self._entry(""))

    def discard(self) -> None:
        self._fs.cancelDeleteOnExit(self._entry(""))
        self._fs.delete(self._entry(""), True)
