"""Decode, validate and encode the JSON items in lists and topics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftline.functions import strict_json
from siftline.operators.fence import with_pushdown_barrier

ITEM_FIELDS = "id string, text string, label bigint"
PREDICTION_FIELDS = "id string, pred int, prob double, ts string"

# Matches Spark's string representation of JSON values that are neither strings nor integers.
_OTHER_JSON_VALUE = r'\A(?:[\[{]|true\z|false\z|-?[0-9]++[.eE]|"-?Infinity)'


def _string_or_integer(field: str) -> str:
    """Build SQL that returns the field if it is a JSON string or integer. Only ambiguous values are reparsed."""
    reparsed_expr = strict_json.as_string(
        f"from_json(payload, '{field} variant').{field}"
    )
    return f"if(_item.{field} RLIKE r'{_OTHER_JSON_VALUE}', {reparsed_expr}, _item.{field})"


def _parse_label() -> str:
    """Build SQL that parses the label as 0 or 1. Only ambiguous values are reparsed, to check they are numbers."""
    number_expr = strict_json.as_number("from_json(payload, 'label variant').label")
    truncated_expr = f"try_cast({number_expr} AS int)"
    return f"""CASE WHEN _item.label = '0' THEN 0
                    WHEN _item.label = '1' THEN 1
                    WHEN try_cast(_item.label AS double) > -1 AND try_cast(_item.label AS double) < 2
                    THEN {truncated_expr} END"""


def _decode(df: DataFrame, labeled: bool) -> DataFrame:
    schema = "id string, text string" + (", label string" if labeled else "")
    field_exprs = {name: _string_or_integer(name) for name in ("id", "text")}
    if labeled:
        field_exprs["label"] = _parse_label()
    decoded_df = (
        df.selectExpr("*", f"{strict_json.parse_object('payload', schema)} AS _parsed")
        .selectExpr(
            "* EXCEPT (_parsed)",
            f"{strict_json.extract_object('_parsed', 'payload')} AS _item",
        )
        .selectExpr("*", *(f"{expr} AS {name}" for name, expr in field_exprs.items()))
    )
    return with_pushdown_barrier(decoded_df, *field_exprs)


def decode_items(df: DataFrame, labeled: bool = False) -> DataFrame:
    """Decode ``payload`` into ``id``, ``text`` and a rejection ``reason``, which is null for valid items.

    A valid item is one strict JSON object whose id and text are strings or integers. With ``labeled``
    it also needs a ``label``: "0", "1" or a number that truncates to one of them.
    """
    checks = {
        "payload IS NULL": "'null_payload'",
        "_item IS NULL": f"if({strict_json.is_json('payload')}, 'not_object', 'bad_json')",
        "id IS NULL": "'bad_id'",
        "text IS NULL": "'bad_text'",
    }
    if labeled:
        is_null_label = "contains(payload, 'null') AND array_contains(json_object_keys(payload), 'label')"
        checks |= {
            f"_item.label IS NULL AND NOT ({is_null_label})": "'no_label'",
            "label IS NULL": "'bad_label'",
        }
    when_clauses = " ".join(
        f"WHEN {condition} THEN {reason}" for condition, reason in checks.items()
    )
    validated_df = _decode(df, labeled).selectExpr(
        "* EXCEPT (_item)", f"CASE {when_clauses} END AS reason"
    )
    return with_pushdown_barrier(validated_df, "reason")


def validate_items(df: DataFrame, labeled: bool = False) -> DataFrame:
    """Apply ``decode_items`` for jobs that process valid and invalid items in one pass.

    Valid items get a null ``payload``. Invalid items keep theirs and get an empty ``text``, which is cheap
    to tokenise and score.
    """
    return decode_items(df, labeled).withColumns(
        {
            "text": F.expr("if(reason IS NULL, text, '')"),
            "payload": F.expr("if(reason IS NULL, NULL, payload)"),
        }
    )


def filter_valid_items(df: DataFrame) -> DataFrame:
    """Return the rows that are valid for scoring, with ``id`` and ``text`` in place of ``payload``."""
    return (
        _decode(df, labeled=False)
        .filter("id IS NOT NULL AND text IS NOT NULL")
        .drop("payload", "_item")
    )


def filter_labeled_items(df: DataFrame) -> DataFrame:
    """Return the rows that are valid for training, with ``id``, ``text`` and ``label`` in place of ``payload``."""
    is_valid = "id IS NOT NULL AND text IS NOT NULL AND label IS NOT NULL"
    return _decode(df, labeled=True).filter(is_valid).drop("payload", "_item")


def item_payload() -> Column:
    """Encode ``id``, ``text`` and ``label`` as a JSON payload, omitting the label if it is null."""
    return F.expr(
        "to_json(struct(id, text, label), map('ignoreNullFields', 'true')) AS payload"
    )


def prediction_payload() -> Column:
    """Encode ``id``, ``pred``, ``prob`` and ``ts`` as a JSON payload. Fails on NaN, which JSON can't represent."""
    prob_expr = "if(isnan(prob), raise_error('A probability is NaN and has no JSON form'), prob)"
    return F.expr(f"to_json(struct(id, pred, {prob_expr} AS prob, ts)) AS payload")


def unpack_payload(df: DataFrame, schema: str) -> DataFrame:
    """Parse ``payload`` into columns without validation. Use only for payloads written by this library."""
    return df.selectExpr("*", f"inline(array(from_json(payload, '{schema}')))")
