"""File and directory operations on any storage that Spark can access."""

import time
from collections import deque

from pyspark import SparkContext

# How long obsolete table files are retained for in-flight readers.
GRACE_PERIOD_S = 600
# Paths created by the current run. Only these are eligible for deletion.
_created_in_this_run: set[str] = set()


class FileSystem:
    """Hadoop file system wrapper for ``location``. For paths and metadata only, never row data."""

    def __init__(self, context: SparkContext, location: str):
        self._path = getattr(context._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            context._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, including the file system's scheme and host."""
        return self._system.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return the fully qualified ``path`` as a percent-encoded URI."""
        return self._system.makeQualified(self._path(path)).toUri().toString()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        statuses = self._system.listStatus(self._path(directory))
        return sorted(status.getPath().getName() for status in statuses)

    def glob(self, pattern: str) -> list[str]:
        """Return sorted full paths matching ``pattern``, including those Spark treats as hidden."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        return sorted(status.getPath().toString() for status in statuses)

    def matches_any(self, pattern: str) -> bool:
        """Check if ``pattern`` has a match without fetching paths, which costs several JVM calls each."""
        return len(self._system.globStatus(self._path(pattern)) or []) > 0

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str = "") -> None:
        """Write ``text`` to a new file at ``path``. Fails if the file already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_folder(self, directory: str) -> None:
        """Create ``directory`` and its parents if they do not exist."""
        self._system.mkdirs(self._path(directory))

    def publish(self, staging_path: str, path: str) -> None:
        """Rename a staged file or directory to its final ``path``. Fails if ``path`` exists."""
        if self.exists(path):
            raise FileExistsError(path)
        if not self._system.rename(self._path(staging_path), self._path(path)):
            raise OSError(f"cannot rename {staging_path} to {path}")
        if staging_path in _created_in_this_run:
            _created_in_this_run.remove(staging_path)
            _created_in_this_run.add(path)

    def claim(self, path: str) -> None:
        """Register ``path`` before creating it, so ``discard`` can delete it or its children."""
        if self.exists(path):
            raise FileExistsError(path)
        _created_in_this_run.add(path)

    def discard(self, path: str) -> bool:
        """Delete a path claimed in this run, or a direct child of one. Other paths are ignored."""
        if _created_in_this_run.isdisjoint({path, path.rpartition("/")[0]}):
            return False
        _created_in_this_run.discard(path)
        return self._system.delete(self._path(path), True)

    def make_temporary_folder(self, directory: str) -> None:
        """Create a new directory that is deleted when the application exits."""
        self.claim(directory)
        self.make_folder(directory)
        self._system.deleteOnExit(self._path(directory))


class RetiredPaths:
    """Queue of obsolete paths, retained for ``grace_s`` seconds so in-flight readers can finish."""

    def __init__(self, grace_s: float):
        self._grace_s = grace_s
        self._waiting: deque[tuple[float, str]] = deque()

    def exchange(self, obsolete_paths: list[str]) -> list[str]:
        """Enqueue ``obsolete_paths``, then dequeue and return paths whose grace period has expired."""
        now, expired_paths = time.monotonic(), []
        self._waiting.extend((now + self._grace_s, path) for path in obsolete_paths)
        while self._waiting and self._waiting[0][0] <= now:
            expired_paths.append(self._waiting.popleft()[1])
        return expired_paths
