"""Users' CSV and Parquet datasets, mapped to the ``(id, text, label)`` rows that the jobs take."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.types import BooleanType, DataType, IntegralType, NumericType

from siftline.errors import InvalidInput
from siftline.functions.csv_text import parse_integer
from siftline.operators import csv_records, splits
from siftline.operators.skew import number_duplicates
from siftline.sources import files
from siftline.sources.csv_files import read_csv_records
from siftline.sources.tables import repartition_small_input

FORMATS = ("csv", "parquet")


@dataclass(frozen=True)
class Columns:
    """Source column names. Only the text column is required; set ``label`` to None to ignore labels."""

    text: str = "text"
    label: str | None = "label"
    id: str = "id"


@dataclass(frozen=True)
class Dataset:
    """The valid ``rows``, plus the ``rejected`` rows in the schema of the quarantine table named by ``kind``.

    ``key`` lists the columns that uniquely identify a row, if any.
    """

    rows: DataFrame
    rejected: DataFrame
    kind: str
    key: tuple[str, ...] = ()

    def split(self, test_share: float, seed: int = splits.SEED) -> DataFrame:
        """Add ``is_test``, independent of row order. Without a key, distinguishing duplicates requires a shuffle."""
        if self.key:
            return self.rows.withColumn(
                "is_test", splits.held_out(self.key, test_share, seed)
            )
        return splits.split_unkeyed(self.rows, test_share, seed)


def read_dataset(
    spark: SparkSession,
    path: str,
    file_format: str,
    columns: Columns = Columns(),
    labeled: bool = False,
) -> Dataset:
    """Read a "csv" or "parquet" file or directory. If ``labeled`` is set, the label column is required."""
    match file_format.lower():
        case "parquet":
            return from_table(
                repartition_small_input(
                    spark.read.parquet(files.resolve_path_pattern(spark, path))
                ),
                columns,
                labeled,
            )
        case "csv":
            return from_csv_records(read_csv_records(spark, path), columns, labeled)
    raise InvalidInput(f"Unknown format {file_format!r}: use {' or '.join(FORMATS)}")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _build_label_exprs(col_name: str, data_type: DataType) -> tuple[Column, Column]:
    """Return the label truncated to an int, and a 0-or-1 check on the source type to allow predicate pushdown."""
    if isinstance(data_type, IntegralType):
        return expr(f"CAST({col_name} AS int)"), expr(f"{col_name} IN (0, 1)")
    if isinstance(data_type, NumericType):
        return expr(f"CAST({col_name} AS int)"), expr(
            f"{col_name} > -1 AND {col_name} < 2"
        )
    if isinstance(data_type, BooleanType):
        return expr(f"CAST({col_name} AS int)"), expr(f"{col_name} IS NOT NULL")
    parsed_label = expr(parse_integer(f"CAST({col_name} AS string)"))
    return parsed_label, parsed_label.isin(0, 1)


def from_table(
    df: DataFrame, columns: Columns = Columns(), labeled: bool = False
) -> Dataset:
    """Split rows into valid and rejected. Valid rows have non-null text and, if the column exists, a 0 or 1 label.

    If there is no id column, ids are generated from the text's hash and the duplicate number, so they
    are unique and deterministic across runs.
    """
    column_types = {field.name: field.dataType for field in df.schema}
    for role, name in {
        "text": columns.text,
        **({"label": columns.label} if labeled else {}),
    }.items():
        if name not in column_types:
            raise InvalidInput(
                f"The {role} column {name!r} is missing; the columns are {list(column_types)}"
            )

    def cast_to_string(name: str | None) -> Column:
        return expr(
            f"CAST({_quote_identifier(name) if name in column_types else 'NULL'} AS string)"
        )

    label = lit(None).cast("int")
    is_valid_label = lit(True)
    if columns.label in column_types:
        label, is_valid_label = _build_label_exprs(
            _quote_identifier(columns.label), column_types[columns.label]
        )
    has_text = col(_quote_identifier(columns.text)).isNotNull()
    base_cols = [
        cast_to_string(columns.id).alias("id"),
        cast_to_string(columns.text).alias("text"),
    ]

    valid_df = df.filter(has_text & is_valid_label)
    output_cols = [*base_cols, label.alias("label")]
    if columns.id not in column_types:
        generated_id = "concat_ws('-', left(sha2(text, 256), 32), label, copy_no) AS id"
        output_df = number_duplicates(
            valid_df.select(*output_cols).drop("id")
        ).selectExpr(generated_id, "text", "label")
        key = ("id",)
    else:
        output_df, key = valid_df.select(*output_cols), ()
    rejected_df = df.filter(~(has_text & is_valid_label).eqNullSafe(True)).select(
        *base_cols,
        cast_to_string(columns.label).alias("label"),
        when(has_text, "bad_label").otherwise("null_text").alias("reason"),
    )
    return Dataset(output_df, rejected_df, "dataset_rows", key)


def from_csv_records(
    records_df: DataFrame, columns: Columns = Columns(), labeled: bool = False
) -> Dataset:
    """Split CSV records into valid and rejected rows, resolving columns against each file's own header.

    A file that ends inside a quoted field or lacks a required column is rejected entirely, as a single row
    with a null record number. If there is no id column, the id combines the upload id and the record number.
    """
    generated_id = expr("concat(upload_id, '-', record_no)")
    validated_df = records_df.withColumns(
        {
            "id": when(
                csv_records.has_column(columns.id), csv_records.get_field(columns.id)
            ).otherwise(generated_id),
            "text": csv_records.get_field(columns.text),
            "label": csv_records.get_field(columns.label),
            "has_text": csv_records.has_column(columns.text),
            "has_label": csv_records.has_column(columns.label),
        }
    ).withColumn("label", expr(parse_integer("label")))
    validated_df = validated_df.selectExpr(
        "*",
        f"""CASE WHEN open_quote THEN 'open_quote'
                 WHEN NOT has_text OR {labeled} AND NOT has_label THEN 'missing_columns' END AS problem""",
        """CASE WHEN size(fields) <> size(header) THEN 'field_count'
                WHEN text IS NULL THEN 'empty_text'
                WHEN has_label AND NOT coalesce(label IN (0, 1), false) THEN 'bad_label' END AS fault""",
    )
    key = ("upload_id", "record_no")
    rejected_df = validated_df.filter(
        "if(problem IS NULL, fault IS NOT NULL AND record_no IS NOT NULL, coalesce(record_no, 1) = 1)"
    ).selectExpr(
        "upload_id",
        "file_name",
        "if(problem IS NULL, record_no, NULL) AS record_no",
        "coalesce(problem, fault) AS reason",
        "if(problem IS NULL, fields, header) AS fields",
    )
    valid_df = validated_df.filter("problem IS NULL AND fault IS NULL").select(
        *key, "id", "text", "label"
    )
    return Dataset(valid_df, rejected_df, "csv_records", key)
