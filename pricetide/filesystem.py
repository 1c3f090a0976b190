"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession

_GLOB_CHARACTERS = "\\*?[]{}"


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, target = _resolve_path(spark, path)
    return fs.exists(target)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """List a directory's entry names non-recursively; return an empty list if it does not exist."""
    fs, target = _resolve_path(spark, folder)
    if not fs.exists(target):
        return []
    return [status.getPath().getName() for status in fs.listStatus(target)]


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the absolute, percent-encoded URI of a path."""
    fs, target = _resolve_path(spark, path)
    return fs.makeQualified(target).toUri().toASCIIString()


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return "".join(f"\\{char}" if char in _GLOB_CHARACTERS else char for char in path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file and any missing parent directories."""
    fs, target = _resolve_path(spark, path)
    stream = fs.create(target, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def make_directory(spark: SparkSession, path: str) -> None:
    fs, target = _resolve_path(spark, path)
    fs.mkdirs(target)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory. The destination must not exist."""
    (fs, source), (_, target) = _resolve_path(spark, path), _resolve_path(
        spark, new_path
    )
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"cannot move {path} to {new_path}")


def make_temp_directory(spark: SparkSession, path: str) -> None:
    """Create a new directory that is deleted when the Spark application exits."""
    fs, target = _resolve_path(spark, path)
    if fs.exists(target) or not fs.mkdirs(target):
        raise FileExistsError(f"cannot create {path} as a new folder")
    fs.deleteOnExit(target)
