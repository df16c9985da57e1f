"""Path utilities built on the Hadoop FileSystem API, supporting local, HDFS and object-store paths."""

from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def is_same_path(spark: SparkSession, first_path: str, second_path: str) -> bool:
    """Return whether two paths are equal once fully qualified."""
    return _qualify_path(spark, first_path) == _qualify_path(spark, second_path)


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_empty_files(spark: SparkSession, directory: str, suffix: str) -> list[str]:
    """Recursively find zero-byte files whose lower-cased names end in ``suffix``. Spark readers skip empty files."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    statuses = fs.listFiles(hadoop_path, True)
    empty_paths = []
    while statuses.hasNext():
        status = statuses.next()
        if status.getLen() == 0 and (
            path := status.getPath().toString()
        ).lower().endswith(suffix):
            empty_paths.append(path)
    return empty_paths


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def _qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
