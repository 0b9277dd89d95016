"""Small-file I/O and renames on any Hadoop-compatible file system (local, HDFS, object stores)."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory identified by URI. Names passed to its methods are relative to that directory.

    An instance can only delete entries that it allocated with ``reserve`` or created with ``write_text``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._context = spark.sparkContext
        self._hadoop = self._context._jvm.org.apache.hadoop.fs
        self._hadoop_path = self._hadoop.Path
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._own: set[str] = set()

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, which resolves the same way on every node."""
        return (
            self._fs.makeQualified(self._hadoop_path(self.path)).toUri().toASCIIString()
        )

    def child(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._locate(name))

    def create(self, name: str = "") -> None:
        """Create this directory or a subdirectory, including any missing parents."""
        self._fs.mkdirs(self._locate(name))

    def names(self, name: str = "") -> list[str]:
        """List the entry names in this directory or a subdirectory. Return an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._locate(name))
        ]

    def reserve(self, prefix: str) -> str:
        """Generate a unique entry name that can later be passed to ``remove``."""
        name = f"{prefix}-{uuid4().hex}"
        self._own.add(name)
        return name

    def owns(self, name: str) -> bool:
        return name in self._own

    def remove(self, name: str) -> None:
        """Recursively delete an entry owned by this instance."""
        if not self.owns(name):
            raise PermissionError(f"{self.child(name)} was not made by this run")
        self._fs.delete(self._locate(name), True)
        self._own.remove(name)

    def create_temporary(self, prefix: str) -> str:
        """Create a temporary subdirectory that is deleted on application exit, and return its name."""
        name = self.reserve(prefix)
        self.create(name)
        self._fs.deleteOnExit(self._locate(name))
        return name

    def rename(self, source: str, target: str) -> None:
        """Rename an entry in a single operation, overwriting any existing file at ``target``."""
        source_path = self._locate(source)
        target_path = self._locate(target)
        if not self._fs.exists(target_path):
            if not self._fs.rename(source_path, target_path):
                raise OSError(
                    f"cannot rename {self.child(source)} to {self.child(target)}"
                )
            return
        options = self._context._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        self._hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        ).rename(source_path, target_path, options)

    def set_modified(self, name: str, epoch_millis: int) -> None:
        self._fs.setTimes(self._locate(name), epoch_millis, -1)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small file atomically by writing to a temporary file and renaming it."""
        is_new = not self.exists(name)
        parent, separator, _ = name.rpartition("/")
        temp_name = f"{parent}{separator}_draft-{uuid4().hex}"
        stream = self._fs.create(self._locate(temp_name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)
        if is_new:
            self._own.add(name)

    def _locate(self, name: str):
        return self._hadoop_path(self.child(name))
