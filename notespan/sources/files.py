"""File operations missing from the DataFrame API, for any file system that Spark supports."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder on a Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._fs = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._created = False

    def names(self, subfolder: str = ".") -> list[str]:
        """Return the sorted entry names in the folder or a subfolder, excluding hidden entries."""
        folder = self._child(subfolder)
        if not self._fs.exists(folder):
            return []
        names = (status.getPath().getName() for status in self._fs.listStatus(folder))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def exists(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._fs.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder without overwriting an existing target."""
        target = self._child(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._child(name), target):
            raise FileExistsError(f"{self.path}/{new_name}")

    def create_for_session(self) -> None:
        """Create this folder, which must not exist, and mark it for deletion on application exit."""
        if self._fs.exists(self._root):
            raise FileExistsError(self.path)
        self._fs.mkdirs(self._root)
        self._fs.deleteOnExit(self._root)
        self._created = True

    def discard(self) -> None:
        """Delete the folder now. This instance must have created it with `create_for_session`."""
        if not self._created:
            raise PermissionError(f"{self.path} was not made as a scratch folder.")
        self._fs.delete(self._root, True)
        self._fs.cancelDeleteOnExit(self._root)

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)
