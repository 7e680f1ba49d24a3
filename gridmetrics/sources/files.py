"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from secrets import randbelow
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader


def create_append_writer(df: DataFrame) -> DataFrameWriter:
    """Create an append-mode writer for ``df`` with an isolated staging directory.

    By default all jobs share a staging directory, so an append would also commit files left behind by
    a killed job. A random application attempt ID gives this job its own directory.
    """
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", 1 + randbelow(2**31 - 1)
    )


def read_file_stream(
    spark: SparkSession,
    reader: DataStreamReader,
    path: str,
    files_per_batch: int | None,
) -> DataFrame:
    """Read the files arriving at ``path`` as a stream, oldest first."""
    # By default Spark would skip a file that arrives with a modification time over a week in the past.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if HadoopPath(spark, path).is_file():
        # The file source only accepts directories and globs, so express a single file as a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.load(path)


def fingerprint_files(spark: SparkSession, path: str) -> int:
    """Hash the file metadata at ``path`` to detect added, removed or rewritten files without reading them."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return (
        files_df.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]
        or 0
    )


class HadoopPath:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isFile()

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(f"{self._path} was created by another writer")

    def new_folder(self, prefix: str) -> "OwnFolder":
        """Return a handle to a uniquely named subdirectory, without creating it yet."""
        return OwnFolder(self, f"{prefix}-{uuid4().hex}")


class OwnFolder:
    """A uniquely named directory owned by this process. The library never deletes any other kind of path."""

    def __init__(self, parent: HadoopPath, name: str) -> None:
        self.name = name
        self._fs = parent._fs
        self._path = parent._path.suffix(f"/{name}")
        self.path = self._path.toString()

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)
