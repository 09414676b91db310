"""Parse CSV files into a DataFrame of records, each carrying the header of its source file.

The output has the file-level input columns plus ``header``, ``open_quote``, ``record_no`` (1-based) and
``fields``. A file with no parseable records produces one row with a null ``record_no``, so that it is
still reported.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, count, expr, get, lit, nullif

from siftline.functions import csv_text
from siftline.operators.fence import with_pushdown_barrier
from siftline.sources.tables import choose_num_partitions

REQUIRED_COLUMNS = "if(has_label, array('id', 'label', 'text'), array('id', 'text'))"
LARGE_UPLOAD_BYTES = 4 << 20
LINES_PER_CHUNK = 4096


def _with_lines(uploads: DataFrame) -> DataFrame:
    lines_expr = csv_text.extract_records(csv_text.strip_byte_order_mark("content"))
    files = uploads.selectExpr(
        "* EXCEPT (content)", f"{lines_expr} AS lines"
    ).selectExpr(
        "*",
        f"coalesce({csv_text.fields('get(lines, 0)')}, array()) AS header",
        f"coalesce({csv_text.ends_inside_quotes('try_element_at(lines, -1)')}, false) AS open_quote",
    )
    return with_pushdown_barrier(files, "header", "open_quote")


def split_records(
    uploads: DataFrame,
    large_bytes: int | None = LARGE_UPLOAD_BYTES,
    lines_per_piece: int = LINES_PER_CHUNK,
) -> DataFrame:
    """Split the CSV file in each row's ``content`` into records.

    Only files larger than ``large_bytes`` are shuffled. They are repartitioned in chunks of
    ``lines_per_piece`` lines (at least two), so that their records are parsed in parallel.
    """
    small_uploads = (
        uploads
        if large_bytes is None
        else uploads.filter(f"octet_length(content) <= {large_bytes}")
    )
    small_chunks = _with_lines(small_uploads).selectExpr("*", "0L AS lines_before")
    if large_bytes is None:
        return explode_lines(small_chunks)
    offsets_expr = f"sequence(0, if(open_quote, 0, greatest(size(lines) - 1, 0)), {lines_per_piece})"
    chunk_expr = f"struct(slice(lines, start + 1, {lines_per_piece}) AS lines, start AS lines_before)"
    large_uploads = _with_lines(
        uploads.filter(f"octet_length(content) > {large_bytes}")
    )
    chunks = large_uploads.selectExpr(
        "* EXCEPT (lines)", f"inline(transform({offsets_expr}, start -> {chunk_expr}))"
    )
    repartitioned_chunks = chunks.repartition(
        choose_num_partitions(uploads), "upload_id", "lines_before"
    )
    return explode_lines(small_chunks.unionByName(repartitioned_chunks))


def explode_lines(chunks: DataFrame) -> DataFrame:
    """Explode ``lines`` into one row per record. ``lines_before`` is the chunk's offset within its file."""
    body_expr = "if(open_quote, array(), if(lines_before = 0, slice(lines, 2, size(lines)), lines))"
    records = chunks.selectExpr(
        "* EXCEPT (lines)", f"posexplode_outer({body_expr}) AS (line_no, line)"
    ).selectExpr(
        "* EXCEPT (lines_before, line_no, line)",
        "greatest(lines_before, 1) + line_no AS record_no",
        f"{csv_text.fields('line')} AS fields",
    )
    return with_pushdown_barrier(records, "fields")


def _header_position(name: str | None) -> Column:
    """Return the 1-based position of the column's first occurrence in the header, or 0 if it is missing."""
    return lit(0) if name is None else array_position("header", name).cast("int")


def has_column(name: str | None) -> Column:
    return _header_position(name) > 0


def get_field(name: str | None) -> Column:
    """Return a record's value for the first column with this name, or null if it is empty or missing."""
    return nullif(get("fields", _header_position(name) - 1), lit(""))


def validate_uploads(records: DataFrame) -> DataFrame:
    """Validate uploaded records before they are loaded into lists, requiring labels if ``has_label``.

    Adds the file-level ``problem`` and ``missing`` columns, the ``reason`` for skipping a record, and ``id``,
    ``text`` and ``label``. ``accepted`` marks the records to load. Only skipped records retain ``fields``.
    """
    missing_columns_expr = (
        f"nullif(array_join(array_except({REQUIRED_COLUMNS}, header), ','), '')"
    )
    return (
        records.withColumns({name: get_field(name) for name in ("id", "text", "label")})
        .withColumns(
            {
                "label": expr(
                    f"if(has_label, {csv_text.parse_integer('label')}, NULL)"
                ),
                "missing": expr(f"if(open_quote, NULL, {missing_columns_expr})"),
            }
        )
        .selectExpr(
            "*",
            "CASE WHEN open_quote THEN 'open_quote' WHEN missing IS NOT NULL THEN 'missing_columns' END AS problem",
        )
        .selectExpr(
            "*",
            """CASE WHEN problem IS NOT NULL OR record_no IS NULL THEN NULL
                    WHEN size(fields) <> size(header) THEN 'field_count'
                    WHEN id IS NULL THEN 'empty_id'
                    WHEN text IS NULL THEN 'empty_text'
                    WHEN has_label AND label IS NULL THEN 'bad_label' END AS reason""",
        )
        .selectExpr(
            "*",
            "problem IS NULL AND record_no IS NOT NULL AND reason IS NULL AS accepted",
        )
        .withColumn("fields", expr("if(reason IS NULL, NULL, fields)"))
        .drop("header", "open_quote")
    )


def build_upload_reports(validated_records: DataFrame) -> DataFrame:
    """Aggregate ``validate_uploads`` output to one row per file, with ``ok`` and loaded and skipped row counts."""
    return (
        validated_records.groupBy(
            "upload_id", "file_name", "list_key", "flush_first", "problem", "missing"
        )
        .agg(
            expr("count_if(accepted) AS rows_pushed"),
            count("reason").alias("rows_skipped"),
        )
        .selectExpr("*", "problem IS NULL AS ok")
    )


def infer_column_types(records: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values, for each file and column."""
    type_checks = csv_text.build_type_checks("value")
    when_clauses = " ".join(
        f"WHEN bool_and({check}) FILTER (WHERE value IS NOT NULL) THEN '{name}'"
        for name, check in type_checks.items()
    )
    return (
        records.filter("NOT open_quote")
        .selectExpr(
            "upload_id",
            "if(size(fields) = size(header), fields, NULL) AS fields",
            "posexplode(header)",
        )
        .selectExpr(
            "upload_id",
            "pos + 1 AS column_no",
            "col AS column_name",
            "nullif(get(fields, pos), '') AS value",
        )
        .groupBy("upload_id", "column_no", "column_name")
        .agg(
            count("value").alias("n_values"),
            expr(f"CASE {when_clauses} ELSE 'string' END AS inferred_type"),
        )
    )
