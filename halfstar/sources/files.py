"""File listings and small metadata files, accessed through Spark's Hadoop FileSystem and credentials."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.relational import content_fingerprint


class Folder:
    """A folder on any file system the session can access. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_of(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme that non-Spark clients require."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    @property
    def is_file(self) -> bool:
        """Whether the path points to a file rather than a folder."""
        return self._fs.isFile(self._path)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._path_of(self._path, name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path_of(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path_of(self._path, f".{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._path_of(self._path, name)
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(
                f"{target_path.toString()} was created by another writer"
            )


def compute_listing_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Hash the names, sizes and modification times of the files under ``paths``, without opening them."""
    files = spark.read.format("binaryFile").load(list(paths), recursiveFileLookup=True)
    # The scan skips empty files, so add the file count from the listing, which includes them.
    return f"{len(files._jdf.inputFiles())}-{content_fingerprint(files.select('path', 'length', 'modificationTime'))}"


def list_file_paths(files: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file of a scan, including empty files. The listing stays in the JVM."""
    spark = files.sparkSession
    listing = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files._jdf.inputFiles()
    )
    uris = spark._jsparkSession.createDataset(
        listing, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    normalized_path = (
        "url_decode(replace(replace(value, ':///', ':/'), '+', '%2B')) AS path"
    )
    return DataFrame(uris.toDF(), spark).selectExpr(normalized_path)
