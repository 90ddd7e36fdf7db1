"""Directory operations on any Hadoop file system, including atomic publishing via write-then-rename.

Nothing in this module deletes or overwrites data. Each folder is expected to have one writer at a time.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

# Spark's readers skip names that start with an underscore, so uncommitted writes are not visible.
_PENDING_DIR = "_pending"
_VERSION_PREFIX = "version="


class Folder:
    """A file system path that may not exist yet. ``folder / name`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def _locate(self) -> tuple[Any, Any]:
        hadoop_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def exists(self) -> bool:
        fs, hadoop_path = self._locate()
        return fs.exists(hadoop_path)

    def suffixes(self, prefix: str = "") -> list[str]:
        """Return the sorted names of the entries that start with ``prefix``, with the prefix removed."""
        fs, hadoop_path = self._locate()
        if not fs.exists(hadoop_path):
            return []
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(hadoop_path)
        )
        if not len(paths):
            return []
        # Fetch the listing from the JVM as one string, "{path,path}", to avoid three Py4J calls per entry.
        listing = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
        _, *names = f",{listing[1:-1]}".split(
            f",{paths[0].toString().rpartition('/')[0]}/"
        )
        return sorted(
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )

    def uri(self) -> str:
        """Return the fully qualified URI, as required by non-Hadoop clients."""
        fs, hadoop_path = self._locate()
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def copy_to(self, target: "Folder") -> None:
        """Copy this folder's files to a path that does not exist yet."""
        file_util = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil")
        if not file_util.copy(
            *self._locate(),
            *target._locate(),
            False,
            False,
            self.spark._jsc.hadoopConfiguration(),
        ):
            raise OSError(f"Could not copy {self.path} to {target.path}")

    def write_json(self, name: str, content: dict) -> None:
        fs, hadoop_path = (self / name)._locate()
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(json.dumps(content, ensure_ascii=False, indent=2).encode())
        finally:
            stream.close()

    def read_json(self, name: str) -> dict:
        fs, hadoop_path = (self / name)._locate()
        stream = fs.open(hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    @contextmanager
    def publishing(self, name: str) -> Iterator["Folder"]:
        """Yield a hidden staging directory and rename it to the child ``name`` if the block succeeds."""
        staging_dir = self / _PENDING_DIR / uuid.uuid4().hex
        target = self / name
        yield staging_dir
        fs, staging_path = staging_dir._locate()
        if target.exists() or not fs.rename(staging_path, target._locate()[1]):
            raise OSError(
                f"Could not publish {target.path}; is another job writing there?"
            )

    def _last_version_number(self) -> int:
        return max(map(int, self.suffixes(_VERSION_PREFIX)), default=0)

    def latest_version(self) -> "Folder | None":
        """Return the highest-numbered ``version=<n>`` child, or None if there are no versions."""
        version = self._last_version_number()
        return self / f"{_VERSION_PREFIX}{version}" if version else None

    @contextmanager
    def publishing_version(self) -> Iterator["Folder"]:
        """Like :meth:`publishing`, but publish the next version after :meth:`latest_version`."""
        with self.publishing(
            f"{_VERSION_PREFIX}{self._last_version_number() + 1}"
        ) as staging_dir:
            yield staging_dir
