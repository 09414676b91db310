"""Bundle saved model directories as zip archives for distribution."""

import itertools
import posixpath
import time
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    crc32,
    expr,
    length,
    lit,
    md5,
    sha2,
    struct,
    to_json,
    url_encode,
    when,
)

from siftline.errors import InvalidInput, ModelNotFound
from siftline.functions.utc import format_utc_now
from siftline.sources import files
from siftline.sources.scratch import stage
from siftline.sources.tables import create_local_df

DEFAULT_BUNDLE = "dist/spam_clf.zip"
METADATA_FILE = "metadata.json"
MODEL_TYPE = "Text TF-IDF + LogisticRegression"
MAX_NAME_LENGTH = 200
WRITE_BUFFER_BYTES = 1 << 20

_ZIP_FILE_ATTRIBUTES = 0o100644 << 16


@dataclass(frozen=True)
class Bundle:
    """The path, size and manifest of a model archive."""

    path: str
    n_bytes: int
    manifest: DataFrame


def _deflate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress ``content`` with raw DEFLATE, the format used in zip archives."""
    for batch in batches:
        compressed = [
            zlib.compress(content, wbits=-zlib.MAX_WBITS)
            for content in batch["content"].to_pylist()
        ]
        yield batch.set_column(
            batch.schema.get_field_index("content"),
            "content",
            pa.array(compressed, pa.binary()),
        )


def _write_archive(sink: pa.NativeFile, members: Iterable[dict]) -> None:
    """Write precompressed members sequentially, followed by the zip central directory."""
    entries, now = [], time.gmtime()[:6]
    for member in members:
        entry = zipfile.ZipInfo(member["member"], now)
        entry.compress_type, entry.external_attr = (
            zipfile.ZIP_DEFLATED,
            _ZIP_FILE_ATTRIBUTES,
        )
        entry.CRC, entry.file_size, entry.compress_size = (
            member["crc"],
            member["size"],
            len(member["content"]),
        )
        entry.header_offset = sink.tell()
        sink.write(entry.FileHeader())
        sink.write(member["content"])
        entries.append(entry)
    with zipfile.ZipFile(sink, "w") as archive:
        archive.filelist.extend(entries)


def _write_archives(
    batches: Iterator[pa.RecordBatch], folder_uri: str
) -> Iterator[pa.RecordBatch]:
    """Stream members into their archives and yield the archive names. Input must be sorted by archive.

    Each archive is written to a temporary file and then renamed, so task retries leave no corrupt archives.
    """
    filesystem, out_dir = files.open_in_task(folder_uri)
    filesystem.create_dir(out_dir)
    members = (member for batch in batches for member in batch.to_pylist())
    for name, archive_members in itertools.groupby(members, key=itemgetter("archive")):
        temp_path = posixpath.join(out_dir, f".{uuid.uuid4().hex}.unfinished")
        with filesystem.open_output_stream(
            temp_path, buffer_size=WRITE_BUFFER_BYTES
        ) as sink:
            _write_archive(sink, archive_members)
        filesystem.move(temp_path, posixpath.join(out_dir, name))
        yield pa.record_batch({"archive": [name]})


def _metadata(spark: SparkSession, created_utc: str) -> Column:
    build_info = {
        "created_utc": created_utc,
        "spark_version": spark.version,
        "java_version": spark._jvm.System.getProperty("java.specification.version"),
        "pipeline_type": MODEL_TYPE,
    }
    fields = struct(
        "model_dir", *(lit(value).alias(name) for name, value in build_info.items())
    )
    return to_json(fields, {"pretty": "true"}).cast("binary")


def _archive_name() -> Column:
    """Build the archive name from the URL-encoded ``model_dir``, falling back to its hash if too long."""
    encoded = url_encode("model_dir")
    stem = when(length(encoded) <= MAX_NAME_LENGTH, encoded).otherwise(
        sha2("model_dir", 256)
    )
    return concat(stem, lit(".zip"))


def pack_folders(
    model_files: DataFrame,
    out_dir: str,
    archive_name: str | None = None,
    created_utc: str | None = None,
) -> DataFrame:
    """Write one archive per ``model_dir`` from rows of ``rel_path`` and ``content``, and return the manifest.

    Members are stored under the model directory's base name, with a regenerated ``metadata.json`` whose size
    and checksum are null in the manifest. Archives are named after ``model_dir`` unless ``archive_name`` is
    set, and overwrite existing ones. Files are checksummed and compressed before the shuffle, so the
    writer task only copies bytes and no model has to fit in memory.
    """
    spark = model_files.sparkSession
    is_metadata = col("rel_path") == METADATA_FILE
    metadata_cols = {
        "rel_path": lit(METADATA_FILE),
        "content": _metadata(spark, created_utc or format_utc_now()),
    }
    metadata_files = (
        model_files.select("model_dir").distinct().withColumns(metadata_cols)
    )
    members = metadata_files.unionByName(
        model_files.filter(~is_metadata).select(*metadata_files.columns)
    ).select(
        "model_dir",
        (lit(archive_name) if archive_name else _archive_name()).alias("archive"),
        expr("concat(substring_index(model_dir, '/', -1), '/', rel_path) AS member"),
        when(~is_metadata, length("content").cast("bigint")).alias("n_bytes"),
        when(~is_metadata, md5("content")).alias("md5"),
        length("content").alias("size"),
        crc32("content").alias("crc"),
        "content",
    )
    compressed = stage(members.mapInArrow(_deflate, members.schema))
    write_partition = partial(
        _write_archives, folder_uri=files.qualified_uri(spark, out_dir)
    )
    by_archive = compressed.select(
        "archive", "member", "size", "crc", "content"
    ).repartition("archive")
    by_archive.sortWithinPartitions("archive", "member").mapInArrow(
        write_partition, "archive string"
    ).count()
    return compressed.drop("size", "crc", "content")


def read_folder(spark: SparkSession, model_dir: str) -> DataFrame:
    """Read all files under a directory, including the hidden and empty files that Spark's readers skip."""
    uri = files.qualified_uri(spark, model_dir)
    filesystem, root = files.open_in_task(uri)
    if filesystem.get_file_info(root).type != fs.FileType.Directory:
        raise ModelNotFound(f"There is no model folder {model_dir}")
    file_infos = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
    rel_paths = {
        posixpath.relpath(info.path, root) for info in file_infos if info.is_file
    }
    if not rel_paths:
        raise ModelNotFound(f"The model folder {model_dir} is empty")

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = files.open_in_task(uri)
        for rel_path in (
            rel_path for batch in batches for rel_path in batch["rel_path"].to_pylist()
        ):
            with filesystem.open_input_file(posixpath.join(root, rel_path)) as source:
                yield pa.record_batch(
                    {"rel_path": [rel_path], "content": [source.read()]}
                )

    listing = spark.createDataFrame(
        pa.table({"rel_path": pa.array(sorted(rel_paths), pa.string())})
    )
    contents = listing.mapInArrow(read_files, "rel_path string, content binary")
    return contents.withColumn("model_dir", lit(model_dir.rstrip("/")))


def pack_model(
    spark: SparkSession, model_dir: str, out_path: str = DEFAULT_BUNDLE
) -> Bundle:
    """Bundle a model directory into the archive ``out_path``, overwriting any existing archive.

    The same ``metadata.json`` is written to the directory and the archive, so the two can be matched later.
    """
    (out_dir, archive_name), now = posixpath.split(out_path), format_utc_now()
    manifest = pack_folders(
        read_folder(spark, model_dir), out_dir or ".", archive_name, now
    )
    model_dir_df = create_local_df(
        spark, [{"model_dir": model_dir.rstrip("/")}], "model_dir string"
    )
    filesystem, root = files.open_in_task(files.qualified_uri(spark, model_dir))
    with filesystem.open_output_stream(posixpath.join(root, METADATA_FILE)) as sink:
        sink.write(model_dir_df.select(_metadata(spark, now)).first()[0])
    return Bundle(out_path, files.get_file_size(spark, out_path), manifest)


def unpack_model(spark: SparkSession, bundle_path: str, out_dir: str) -> str:
    """Extract a bundle, one member at a time, into a new or empty directory and return the model's path."""
    if files.names_in(spark, out_dir):
        raise InvalidInput(f"Won't unpack into {out_dir}: it isn't empty")
    filesystem, path = files.open_in_task(files.qualified_uri(spark, bundle_path))
    with filesystem.open_input_file(path) as source, zipfile.ZipFile(source) as archive:
        members = [name for name in archive.namelist() if not name.endswith("/")]
        root_dirs = {name.partition("/")[0] for name in members}
        if len(root_dirs) != 1 or any(".." in name.split("/") for name in members):
            raise InvalidInput(f"{bundle_path} doesn't hold exactly one model folder")
        for name in members:
            # Skip the hidden checksum files; Hadoop regenerates them on write.
            if not name.endswith(".crc"):
                files.write_bytes(spark, f"{out_dir}/{name}", archive.read(name))
    return f"{out_dir}/{root_dirs.pop()}"
