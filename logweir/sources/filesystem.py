"""File system operations that DataFrame readers and writers do not provide."""

from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

_PARALLEL_MOVES = 32


class FileSystem:
    """A wrapper around the Hadoop file system for ``path``, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._store = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._store.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        # Fetch the paths as a single string to avoid several JVM calls per entry.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._store.listStatus(self._path(directory))
        )
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def data_names(self, directory: str) -> list[str]:
        """Return ``names`` without the hidden entries that Spark's readers ignore."""
        return [
            name for name in self.names(directory) if not name.startswith(("_", "."))
        ]

    def data_files(self, path: str) -> list[str]:
        """Return the relative paths of the data files in a table's root and ``column=value`` partition directories."""
        names = self.data_names(path)
        nested = [
            f"{name}/{file}"
            for name in names
            if "=" in name
            for file in self.data_names(f"{path}/{name}")
        ]
        return [name for name in names if "=" not in name] + nested

    def resolve(self, path: str) -> tuple[str, str, str]:
        """Return the scheme, authority and path of an existing file after resolving any mount points."""
        if not self.exists(path):
            raise FileNotFoundError(path)
        uri = self._store.resolvePath(self._path(path)).toUri()
        return uri.getScheme(), uri.getAuthority() or "", uri.getPath()

    def make_folder(self, path: str) -> None:
        self._store.mkdirs(self._path(path))

    def make_new_folder(self, path: str) -> None:
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)

    def _make_unique_folder(self, parent: str, prefix: str) -> str:
        path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self.make_folder(path)
        return path

    def make_application_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory that is deleted when the application ends."""
        app_dir = self._make_unique_folder(parent, prefix)
        self._store.deleteOnExit(self._path(app_dir))
        return app_dir

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named directory and delete it when the context exits."""
        temp_dir = self._make_unique_folder(parent, prefix)
        try:
            yield temp_dir
        finally:
            self._store.delete(self._path(temp_dir), True)

    @contextmanager
    def tentative_folder(
        self, parent: str, prefix: str, temp_name: str
    ) -> Iterator[str]:
        """Create a uniquely named directory. On failure, delete it; on success, delete only its ``temp_name`` entry."""
        directory = cleanup_path = self._make_unique_folder(parent, prefix)
        try:
            yield directory
            cleanup_path = f"{directory}/{temp_name}"
        finally:
            self._store.delete(self._path(cleanup_path), True)

    def touch(self, path: str) -> None:
        self._store.createNewFile(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Move a file unless the target exists, as an object store rename can be interrupted after its copy step."""
        if not self.exists(target) and not self._store.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"could not move {source} to {target}")

    def move_all(self, moves: Mapping[str, str]) -> None:
        """Move files according to a source-to-target mapping, in parallel if there are many."""
        for directory in {target.rpartition("/")[0] for target in moves.values()}:
            self.make_folder(directory)
        if len(moves) <= _PARALLEL_MOVES:
            for source, target in moves.items():
                self.move(source, target)
        else:
            with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
                list(pool.map(self.move, moves.keys(), moves.values()))
