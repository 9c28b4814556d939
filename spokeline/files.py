"""Helpers for marker files and directory listings on any file system Spark is configured for."""

from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession

# Spark ignores files and directories with these prefixes when reading data.
HIDDEN_PREFIXES = ("_", ".")

_READ_BUFFER_BYTES = 1 << 16


class Location:
    """A file or directory on a local or remote file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def resolve(self) -> tuple:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def absolute(self) -> "Location":
        """Return the fully qualified location, including its scheme and independent of the working directory."""
        fs, path = self.resolve()
        return Location(self.spark, fs.makeQualified(path).toString())

    def exists(self) -> bool:
        fs, path = self.resolve()
        return fs.exists(path)

    def make_folder(self) -> None:
        fs, path = self.resolve()
        fs.mkdirs(path)

    def children(self) -> Iterator[str]:
        """Yield the names of this directory's entries in arbitrary order, or nothing if it does not exist."""
        fs, path = self.resolve()
        for status in fs.listStatus(path) if fs.exists(path) else ():
            yield status.getPath().getName()

    def partition_values(self, column: str) -> list[str]:
        """Return the sorted values of the ``column=value`` partition directories directly under this one."""
        prefix = f"{column}="
        return sorted(
            name.removeprefix(prefix)
            for name in self.children()
            if name.startswith(prefix)
        )

    def first_line(self) -> str | None:
        """Return the first line of this file or of any data file under this directory, or None if there is none."""
        fs, path = self.resolve()
        if fs.getFileStatus(path).isFile():
            with closing(fs.open(path)) as file, closing(
                self._decompressed(file)
            ) as stream:
                chunks = [stream.readNBytes(_READ_BUFFER_BYTES)]
                while chunks[-1] and b"\n" not in chunks[-1]:
                    chunks.append(stream.readNBytes(_READ_BUFFER_BYTES))
                return b"".join(chunks).partition(b"\n")[0].decode("utf-8-sig")
        return next(
            filter(
                None, ((self / name).first_line() for name in self._visible_children())
            ),
            None,
        )

    def has_data(self) -> bool:
        """Return whether this directory contains anything other than marker and temporary files."""
        return any(self._visible_children())

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this location."""
        fs, path = self.resolve()
        return fs.getContentSummary(path).getLength() if fs.exists(path) else 0

    def move_data_into(self, target: "Location") -> None:
        """Recursively move data files into ``target``, preserving relative paths and keeping its existing files."""
        fs, _ = self.resolve()
        for name in list(self._visible_children()):
            source, destination = self / name, target / name
            if not destination.exists():
                if not fs.rename(source.resolve()[1], destination.resolve()[1]):
                    raise OSError(
                        f"{source.path} could not be moved to {destination.path}"
                    )
            elif fs.getFileStatus(source.resolve()[1]).isDirectory():
                source.move_data_into(destination)

    def read_text(self) -> str:
        fs, path = self.resolve()
        with closing(fs.open(path)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, text: str = "") -> None:
        fs, path = self.resolve()
        with closing(fs.create(path)) as stream:
            stream.write(text.encode())

    def _decompressed(self, stream):
        is_gzipped = self.path.endswith(".gz")
        return (
            getattr(self.spark._jvm, "java.util.zip.GZIPInputStream")(stream)
            if is_gzipped
            else stream
        )

    def _visible_children(self) -> Iterator[str]:
        return (
            name for name in self.children() if not name.startswith(HIDDEN_PREFIXES)
        )
