"""File system utilities not covered by the DataFrame API, for any Hadoop-compatible storage."""

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the JVM ``(FileSystem, Path)`` pair for ``path``."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(hadoop_path)
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return sorted(
        path.rpartition("/")[2] for path in _java_array_to_strings(spark, paths)
    )


def list_input_files(df: DataFrame) -> list[str]:
    """Return the URIs of the files that ``df`` reads."""
    return _java_array_to_strings(df.sparkSession, df._jdf.inputFiles())


def _java_array_to_strings(spark: SparkSession, array) -> list[str]:
    """Convert a JVM array to strings in one transfer, avoiding a slow Py4J call per element."""
    joined = (
        _get_java_class(spark, "scala.Predef").genericWrapArray(array).mkString("\n")
    )
    return joined.split("\n") if joined else []


def create_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically, so readers never see a partial write."""
    create_text(spark, f"{path}.draft", text)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path.suffix(".draft"), hadoop_path):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
