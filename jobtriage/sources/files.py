"""File utilities built on the Hadoop FileSystem API, so they work on any file system Spark can read."""

from __future__ import annotations

from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a folder."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.isDirectory(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that equivalent paths compare equal."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = locate(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    file_system, hadoop_path = locate(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def read_parquet_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the columns of a Parquet file or folder. A single file's footer is read without a Spark job."""
    file_system, hadoop_path = locate(spark, path)
    if not file_system.isFile(hadoop_path):
        return spark.read.parquet(path).columns
    input_file_cls = getattr(
        spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    )
    reader_cls = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    reader = reader_cls.open(
        input_file_cls.fromPath(hadoop_path, file_system.getConf())
    )
    try:
        schema = reader.getFileMetaData().getSchema()
    finally:
        reader.close()
    return [schema.getFieldName(index) for index in range(schema.getFieldCount())]


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str, limit: int | None = None) -> bytes:
    """Read a small file in full, or the first `limit` bytes of any file."""
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(
            stream.readAllBytes() if limit is None else stream.readNBytes(limit)
        )
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    return read_bytes(spark, path).decode() if exists(spark, path) else None
