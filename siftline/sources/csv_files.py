"""Read CSV files as records and export DataFrames as CSV.

Quoted fields can contain newlines, so Spark reads each multiline CSV file in a single task. This module
reads large files in parallel splits instead: it groups lines into chunks, determines which chunks start
inside a quoted field, and then splits them at record boundaries.
"""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from siftline.errors import InvalidInput
from siftline.functions import csv_text
from siftline.operators.csv_records import explode_lines, split_records
from siftline.operators.ordered import RunningAggregate, with_running_aggregates
from siftline.operators.skew import lookup_join
from siftline.sources import files
from siftline.sources.scratch import cached, create_scratch_dir, stage
from siftline.sources.tables import create_local_df

MAX_WHOLE_FILE_BYTES = 16 << 20
LINES_PER_CHUNK = 4096
RECORDS_PER_EXPORTED_FILE = 1_000_000

_RFC_4180_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
}
_CHUNK_KEYS = ["file_name", "split", "chunk"]


def _file_name_sql(uri: str = "_metadata.file_path") -> str:
    # Normalize URIs without a host, which file listings and scans format differently.
    return f"replace({uri}, ':///', ':/') AS file_name"


def _decoded_name_sql(uri: str) -> str:
    return f"url_decode(replace(replace({uri}, ':///', ':/'), '+', '%2B')) AS name"


def _copy_files(copies: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in copies:
        for row in batch.to_pylist():
            (source_fs, source), (target_fs, target) = map(
                files.open_in_task, (row["name"], row["uri"])
            )
            fs.copy_files(source, target, source_fs, target_fs)
        yield batch


def _copy_hidden_files(spark: SparkSession, hidden: list[str]) -> tuple[str, DataFrame]:
    """Copy hidden files to visible names on executors. Return the scratch directory and new-to-old name mapping."""
    scratch_dir = create_scratch_dir(spark, "csv")
    base_uri = files.qualified_uri(spark, scratch_dir)
    path_pairs = [
        {"name": name, "uri": f"{base_uri}/{hashlib.sha256(name.encode()).hexdigest()}"}
        for name in hidden
    ]
    copies_df = create_local_df(spark, path_pairs, "name string, uri string")
    copies_df.mapInArrow(_copy_files, copies_df.schema).count()
    return scratch_dir, copies_df.selectExpr(
        _file_name_sql("uri"), _decoded_name_sql("name")
    )


def read_csv_records(
    spark: SparkSession,
    path: str,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    lines_per_chunk: int = LINES_PER_CHUNK,
) -> DataFrame:
    """Read CSV records from a file, directory tree or glob pattern. ``upload_id`` numbers the files in name order.

    Files starting with "_" or "." (markers and checksums) are skipped unless they are named explicitly or end
    in ".csv". Raises ``InvalidInput`` if the path contains no data files.
    """
    paths = [files.resolve_path_pattern(spark, path)]

    def scan(file_format: str, **options) -> DataFrame:
        return spark.read.load(paths, file_format, recursiveFileLookup=True, **options)

    files_df = files.list_input_files(scan("binaryFile")).selectExpr(
        _file_name_sql("uri"), _decoded_name_sql("uri")
    )
    if hidden_files := files.list_hidden_files(spark, paths[0], ".csv"):
        scratch_dir, copies_df = _copy_hidden_files(spark, hidden_files)
        paths.append(files.resolve_path_pattern(spark, scratch_dir))
        files_df = files_df.join(copies_df, "name", "anti").unionByName(copies_df)
    if files_df.isEmpty():
        raise InvalidInput(f"There is no data file in {path}")
    files_df = files_df.selectExpr(
        "*", "CAST(row_number() OVER (ORDER BY name) AS bigint) AS upload_id"
    )

    sizes_df = scan("binaryFile").selectExpr(_file_name_sql(), "length")
    is_large = f"_metadata.file_size > {whole_file_bytes}"
    small_df = (
        scan("text", wholetext=True)
        .filter(f"NOT {is_large}")
        .selectExpr(_file_name_sql(), "value")
    )
    empty_df = files_df.join(sizes_df, "file_name", "left_anti").selectExpr(
        "file_name", "'' AS value"
    )
    records_df = split_records(
        small_df.unionByName(empty_df).withColumnRenamed("value", "content"),
        large_bytes=None,
    )
    if not sizes_df.filter(f"length > {whole_file_bytes}").isEmpty():
        lines_df = scan("text", lineSep="\n").filter(is_large)
        records_df = records_df.unionByName(
            _parse_large_files(lines_df, lines_per_chunk)
        )
    return (
        lookup_join(records_df, files_df, "file_name")
        .withColumn("file_name", col("name"))
        .drop("name")
    )


def _parse_large_files(lines_df: DataFrame, lines_per_chunk: int) -> DataFrame:
    """Parse large files in chunks, rejecting files with an unclosed quote before reassembling any of their records."""
    with cached(_group_into_chunks(lines_df, lines_per_chunk)) as chunks_df:
        states_df = _compute_quote_states(chunks_df)
        file_states_df = states_df.groupBy("file_name").agg(
            expr("min(struct(split, chunk)) AS first"),
            expr("max_by(ends_inside, struct(split, chunk)) AS open_quote"),
        )
        unclosed_df = stage(
            file_states_df.filter("open_quote").select(
                "file_name", "first.*", "open_quote"
            )
        )
        header_sql = csv_text.fields(f"get({csv_text.extract_records('text')}, 0)")
        rejected_df = chunks_df.join(unclosed_df, _CHUNK_KEYS).selectExpr(
            "file_name",
            "open_quote",
            f"coalesce({header_sql}, array()) AS header",
            "0L AS lines_before",
            "array('') AS lines",
        )
        split_df = stage(
            _split_at_record_boundaries(
                chunks_df.join(
                    states_df.join(unclosed_df, "file_name", "anti"), _CHUNK_KEYS
                )
            )
        )
        return explode_lines(stage(rejected_df)).unionByName(_mended_records(split_df))


def _group_into_chunks(lines_df: DataFrame, lines_per_chunk: int) -> DataFrame:
    """Concatenate consecutive lines into ``text`` chunks, partitioned so that joins on chunk keys avoid a shuffle."""
    numbered_df = lines_df.selectExpr(
        _file_name_sql(),
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line",
        "value",
    )
    text_sql = r"concat(array_join(sort_array(collect_list(struct(line, value))).value, '\n'), '\n') AS text"
    return numbered_df.groupBy(
        "file_name", "split", expr(f"line DIV {lines_per_chunk} AS chunk")
    ).agg(expr(text_sql))


def _compute_quote_states(chunks_df: DataFrame) -> DataFrame:
    """Compute whether each chunk starts and ends inside a quoted field (``starts_inside``, ``ends_inside``).

    A chunk preserves the quote state, toggles it, or resets it to a fixed value. The state at any boundary is
    therefore the value of the last reset, inverted once for each toggling chunk since.
    """
    states_df = chunks_df.selectExpr(
        *_CHUNK_KEYS,
        f"{csv_text.ends_inside_quotes('text')} AS open_from_outside",
        f"{csv_text.ends_inside_quotes(csv_text.as_quoted_continuation('text'))} AS open_from_inside",
    )
    toggle_count = RunningAggregate(
        "sum", "CAST(open_from_outside AND NOT open_from_inside AS int)", "flips"
    )
    reset_sql = "struct(split, chunk, CAST(open_from_outside AS int) + flips AS parity)"
    last_reset = RunningAggregate(
        "max", f"if(open_from_outside = open_from_inside, {reset_sql}, NULL)", "settled"
    )
    for aggregate in (toggle_count, last_reset):
        states_df = with_running_aggregates(
            stage(states_df), ["file_name"], "split", [aggregate], tie_break=["chunk"]
        )
    return stage(
        states_df.selectExpr(
            "*", "(coalesce(settled.parity, 0) + flips) & 1 = 1 AS starts_inside"
        ).selectExpr(
            *_CHUNK_KEYS,
            "starts_inside",
            "if(starts_inside, open_from_inside, open_from_outside) AS ends_inside",
        )
    )


def _split_at_record_boundaries(chunks_df: DataFrame) -> DataFrame:
    """Split each chunk into a ``head`` continuing an earlier record, complete ``lines``, and a partial ``tail``.

    ``n_started`` counts the records that start in the chunk; ``lines_before`` counts those started in earlier chunks.
    """
    continuation_sql = f"substr({csv_text.extract_first_record(csv_text.as_quoted_continuation('text'))}, 2)"
    split_df = (
        chunks_df.selectExpr("*", f"if(starts_inside, {continuation_sql}, '') AS head")
        .selectExpr(
            "*",
            f"{csv_text.extract_records('substr(text, length(head) + 1)')} AS started",
        )
        .selectExpr("*", "size(started) > 0 AND ends_inside AS has_tail")
        .selectExpr(
            *_CHUNK_KEYS,
            "head",
            "slice(started, 1, size(started) - CAST(has_tail AS int)) AS lines",
            "if(has_tail, element_at(started, -1), '') AS tail",
            "size(started) AS n_started",
        )
    )
    record_count = RunningAggregate("sum", "n_started", "lines_before")
    offsets_df = with_running_aggregates(
        stage(split_df.select(*_CHUNK_KEYS, "n_started")),
        ["file_name"],
        "split",
        [record_count],
        ["chunk"],
    )
    return split_df.join(offsets_df.drop("n_started"), _CHUNK_KEYS)


def _mended_records(placed: DataFrame) -> DataFrame:
    """Return the records from split chunks, shuffling only heads and tails to reassemble records that span chunks."""
    fragments_sql = "stack(2, lines_before - 1, head, lines_before + n_started - 1, tail) AS (line, part)"
    reassembled_df = stage(
        placed.selectExpr(*_CHUNK_KEYS, fragments_sql)
        .filter("part <> ''")
        .groupBy("file_name", col("line").alias("lines_before"))
        .agg(
            expr(
                "array(array_join(sort_array(collect_list(struct(split, chunk, part))).part, '')) AS lines"
            )
        )
    )
    blocks_df = (
        placed.filter("size(lines) > 0")
        .select("file_name", "lines_before", "lines")
        .unionByName(reassembled_df)
    )
    headers_df = stage(
        blocks_df.filter("lines_before <= 1")
        .groupBy("file_name")
        .agg(
            expr("max(if(lines_before = 0, lines[0], NULL)) AS first"),
            expr("bool_or(lines_before = 1) AS header_apart"),
        )
        .selectExpr(
            "file_name",
            f"{csv_text.fields('first')} AS header",
            "false AS open_quote",
            "header_apart",
        )
    )
    # A block with no usable records is a placeholder for its whole file, so keep it only if the file has none.
    filtered_df = blocks_df.join(headers_df, "file_name").filter(
        "lines_before > 0 OR NOT header_apart"
    )
    return explode_lines(filtered_df.drop("header_apart"))


def export_csv(rows: DataFrame, path: str) -> None:
    """Write a directory of RFC 4180 CSV files with headers, overwriting any previous export.

    All fields are quoted and whitespace is preserved. Files are kept small because most readers can't split them.
    """
    with files.replacing(rows.sparkSession, path) as output_dir:
        rows.write.option("maxRecordsPerFile", RECORDS_PER_EXPORTED_FILE).csv(
            output_dir,
            mode="append",
            quoteAll=True,
            emptyValue="",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            **_RFC_4180_OPTIONS,
        )
    rows.sparkSession.catalog.refreshByPath(path)


def read_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files with a known schema, failing on any malformed record. Empty fields are read as null."""
    return spark.read.csv(
        path,
        schema,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        **_RFC_4180_OPTIONS,
    )
