"""Path utilities for any file system that Spark supports."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from adtally.session import get_shared_dir

# Hadoop URI schemes for object stores that implement a directory rename as a file-by-file copy.
_NON_ATOMIC_RENAME_SCHEMES = (
    "cos",
    "cosn",
    "gs",
    "oss",
    "s3",
    "s3a",
    "s3n",
    "swift",
    "wasb",
    "wasbs",
)


class Location:
    """A file or directory accessed through the Hadoop FileSystem API, so local and cluster paths behave the same."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def scheme(self) -> str:
        return self._system.getUri().getScheme()

    def qualified(self) -> "Location":
        """Return the fully qualified location, which resolves identically in any process."""
        return Location(self.spark, self._system.makeQualified(self._path).toString())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def names(self) -> list[str]:
        """List the directory's entry names in sorted order, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_json(self) -> Any:
        stream = self._system.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        self.write_bytes(json.dumps(value).encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a new file; an existing one is never overwritten."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        if not self._system.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def claim(self, target: "Location") -> bool:
        """Rename this directory to ``target``, or return False if it exists. Only one concurrent caller succeeds."""
        if self.scheme in _NON_ATOMIC_RENAME_SCHEMES:
            raise OSError(
                f"cannot commit to {target.path}: {self.scheme} does not rename folders atomically"
            )
        if target.exists():
            return False
        self.move_to(target)
        # If the target was created concurrently, Hadoop moves the directory inside it instead of failing.
        nested_dir = target / self.name
        if nested_dir.exists():
            nested_dir.move_to(self)
            return False
        return True

    def new_child(self, prefix: str) -> "OwnFolder":
        """Return a unique child path under this directory."""
        return OwnFolder(self.spark, f"{self.path}/{prefix}{uuid.uuid4().hex}")


class OwnFolder(Location):
    """A directory created and owned by this process. The library only ever deletes directories of this type."""

    def delete(self, child: str | None = None) -> None:
        self._system.delete((self / child if child else self)._path, True)

    def delete_on_exit(self) -> None:
        self._system.deleteOnExit(self._path)


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory under the cluster's shared directory. It is deleted when the application exits."""
    scratch_dir = Location(spark, get_shared_dir(spark)).new_child("adtally-")
    scratch_dir.make_folder()
    scratch_dir.delete_on_exit()
    return scratch_dir.path
