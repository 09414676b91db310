"""File system utilities that use the Spark session's Hadoop configuration."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from siftline.errors import InvalidInput

SMALL_INPUT_BYTES = 32 << 20
MAX_SMALL_INPUT_FILES = 64
REPLACED_DIR = ".siftline-replaced"

_IN_PROGRESS_NAME = ".siftline-unfinished"
_TEMP_PATH_PATTERN = re.compile(r"/(_temporary/|\.spark-staging|\.siftline-)")


def _jvm(spark: SparkSession, name: str):
    """Look up a JVM class by its fully qualified name, using one Py4J call instead of one per name segment."""
    return getattr(spark._jvm, name)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _jvm(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, which resolves the same way on every node."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toUri().toASCIIString()


def open_in_task(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for use on executors, mapping Hadoop's ``s3a`` scheme to ``s3``."""
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _get_file_names(spark: SparkSession, statuses) -> list[str]:
    paths = _jvm(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    # Concatenate the paths in the JVM to avoid one Py4J call per file on large listings.
    joined_paths = _jvm(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]


def exists(spark: SparkSession, path: str) -> bool:
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.exists(hadoop_path)


def get_file_size(spark: SparkSession, path: str) -> int:
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.getFileStatus(hadoop_path).getLen()


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it doesn't exist."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return (
        sorted(_get_file_names(spark, hadoop_fs.listStatus(hadoop_path)))
        if hadoop_fs.exists(hadoop_path)
        else []
    )


def resolve_path_pattern(spark: SparkSession, path: str) -> str:
    """Return a glob pattern for Spark's readers, escaping glob characters if the literal path exists."""
    pattern = re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path) if exists(spark, path) else path
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    if not hadoop_fs.globStatus(hadoop_path):
        raise InvalidInput(f"There is no file or folder {path}")
    return pattern


def list_hidden_files(spark: SparkSession, pattern: str, suffix: str) -> list[str]:
    """Return the URIs of data files that Spark's readers skip because a path segment starts with "_" or ".".

    A file is included if the pattern names it, or if it ends in ``suffix`` and is outside temporary or replaced output.
    """
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    direct_matches = hadoop_fs.globStatus(hadoop_path)

    def glob_subpaths(subpattern: str):
        return (
            hadoop_fs.globStatus(_resolve_hadoop_path(spark, pattern + subpattern)[1])
            or ()
        )

    def iter_hidden_statuses() -> Iterator:
        for index, name in enumerate(_get_file_names(spark, direct_matches)):
            if name.startswith(("_", ".")) and (
                len(direct_matches) == 1 or name.lower().endswith(suffix)
            ):
                yield direct_matches[index]
        subdir_glob = ""
        while glob_subpaths(f"{subdir_glob}/*"):
            for hidden_status in glob_subpaths(f"{subdir_glob}/[_.]*"):
                file_iter = hadoop_fs.listFiles(hidden_status.getPath(), True)
                while file_iter.hasNext():
                    path = (status := file_iter.next()).getPath().toString()
                    if path.lower().endswith(suffix) and not _TEMP_PATH_PATTERN.search(
                        path
                    ):
                        yield status
            subdir_glob += "/*"

    return sorted(
        {
            status.getPath().toUri().toASCIIString()
            for status in iter_hidden_statuses()
            if status.isFile()
        }
    )


def list_input_files(rows: DataFrame) -> DataFrame:
    """Return a DataFrame with the ``uri`` of each input file, including empty files. The listing stays in the JVM."""
    spark = rows.sparkSession
    uris = _jvm(spark, "scala.Predef").genericWrapArray(rows._jdf.inputFiles()).toList()
    jvm_dataset = spark._jsparkSession.createDataset(
        uris, _jvm(spark, "org.apache.spark.sql.Encoders").STRING()
    )
    return DataFrame(jvm_dataset.toDF(), spark).toDF("uri")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(hadoop_fs.open(hadoop_path)) as input_stream:
        return bytes(input_stream.readAllBytes())


def write_bytes(
    spark: SparkSession, path: str, content: bytes, overwrite: bool = False
) -> None:
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(hadoop_fs.create(hadoop_path, overwrite)) as output_stream:
        output_stream.write(content)


def touch(spark: SparkSession, path: str) -> None:
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    hadoop_fs.create(hadoop_path, False).close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not hadoop_fs.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")


class TemporaryFolder:
    """A newly created, randomly named directory that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._system, self._made = _resolve_hadoop_path(spark, self.path)
        if self._system.exists(self._made) or not self._system.mkdirs(self._made):
            raise OSError(f"Could not create a new folder at {self.path}")
        self._system.deleteOnExit(self._made)

    def remove(self) -> None:
        self._system.delete(self._made, True)


@contextmanager
def replacing(
    spark: SparkSession, folder: str, expected: tuple[str, ...] = ()
) -> Iterator[str]:
    """Yield a new or empty output directory whose contents replace those of ``folder`` on success.

    Existing output stays in place until the write completes, then moves to the sibling directory ``REPLACED_DIR``.
    Raises ``InvalidInput`` if ``folder`` contains anything other than Spark output files and the ``expected`` names.
    """
    existing_names = names_in(spark, folder)
    allowed_prefixes = (
        "part-",
        ".part-",
        "_SUCCESS",
        "._SUCCESS",
        "_temporary",
        *expected,
    )
    if unexpected_names := [
        name for name in existing_names if not name.startswith(allowed_prefixes)
    ]:
        raise InvalidInput(
            f"Won't replace {folder}: it holds other files, such as {unexpected_names[0]!r}"
        )
    if not existing_names:
        yield folder
        return
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    parent, _, name = hadoop_fs.makeQualified(hadoop_path).toString().rpartition("/")
    staging_dir = TemporaryFolder(spark, parent, _IN_PROGRESS_NAME)
    try:
        yield f"{staging_dir.path}/output"
        version = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}"
        hadoop_fs.mkdirs(_resolve_hadoop_path(spark, f"{parent}/{REPLACED_DIR}")[1])
        rename(spark, folder, f"{parent}/{REPLACED_DIR}/{name}-{version}")
        rename(spark, f"{staging_dir.path}/output", folder)
    finally:
        staging_dir.remove()


def get_small_input_size(rows: DataFrame) -> int | None:
    """Return the total size of the input files in bytes if they are small enough for a single task, else None."""
    spark = rows.sparkSession
    uris = [] if rows.isStreaming else rows.inputFiles()
    if not uris or len(uris) > MAX_SMALL_INPUT_FILES:
        return None
    total_bytes = 0
    for uri in uris:
        hadoop_fs, hadoop_path = _resolve_hadoop_path(
            spark, _jvm(spark, "java.net.URI")(uri)
        )
        total_bytes += hadoop_fs.getFileStatus(hadoop_path).getLen()
    return total_bytes if total_bytes <= SMALL_INPUT_BYTES else None


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    with replacing(rows.sparkSession, path) as output_dir:
        rows.write.parquet(output_dir, mode="append")
    rows.sparkSession.catalog.refreshByPath(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
