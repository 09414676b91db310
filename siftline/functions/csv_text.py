"""Parse RFC 4180 text into arrays of records and fields. Functions take and return SQL expressions.

The load jobs need per-file headers and per-record field counts, but Spark's CSV reader applies one header to
all files and does not expose field counts. As in most readers, a quote that doesn't start a field is a literal.
All quantifiers are possessive, so matching runs in linear time without growing the stack.
"""

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"?+)?+[^,\n]*+'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"


def strip_byte_order_mark(text: str) -> str:
    return f"if(startswith({text}, '\N{BYTE ORDER MARK}'), substr({text}, 2), {text})"


def as_quoted_continuation(text: str) -> str:
    """Prepend a quote so the text parses as the continuation of a quoted field."""
    return f"""concat('"', {text})"""


def extract_records(text: str) -> str:
    """Extract records in order, skipping empty lines. CRLF-terminated records keep their trailing CR."""
    return rf"regexp_extract_all({text}, r'\G(?:\r?\n)*+(?!\r?\z)({_RECORD})', 1)"


def extract_first_record(text: str) -> str:
    """Extract the text before the first unquoted line feed."""
    return rf"regexp_extract({text}, r'\A{_RECORD}', 0)"


def ends_inside_quotes(text: str) -> str:
    return rf"""({text} RLIKE r'\A(?:{_FIELD}[,\n])*+"{_INSIDE_QUOTES}\z')"""


def fields(record: str) -> str:
    """Split a record from ``extract_records`` into fields and unquote them."""
    line = (
        rf"if(endswith({record}, '\r'), left({record}, length({record}) - 1), {record})"
    )
    raw_fields = f"regexp_extract_all(concat(',', {line}), r',({_FIELD})', 1)"
    # A quoted field is a sequence of quoted segments; the "" between adjacent segments is an escaped quote.
    unquoted = r"""regexp_replace(field, r'\G"([^"]*+)"(?=("?))', '$1$2')"""
    return f"""if(contains({record}, '"'),
                  transform({raw_fields}, field -> if(startswith(field, '"'), {unquoted}, field)),
                  split({line}, ','))"""


def parse_integer(field: str) -> str:
    """Parse a plain decimal as an int, trimming spaces and truncating toward zero; null if invalid or on overflow."""
    is_decimal = rf"{field} RLIKE r'\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++) *+\z'"
    integer_part = f"substring_index(trim({field}), '.', 1)"
    return f"if({is_decimal}, if({integer_part} IN ('', '+', '-'), 0, try_cast({integer_part} AS int)), NULL)"


def build_type_checks(field: str) -> dict[str, str]:
    """Map each candidate column type, narrowest first, to a predicate that checks the field against it."""
    is_integer = rf"{field} RLIKE r'\A[+-]?+[0-9]++\z'"
    timestamp_pattern = (
        r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z\z"
    )
    return {
        "int": f"{is_integer} AND try_cast({field} AS int) IS NOT NULL",
        "bigint": f"{is_integer} AND try_cast({field} AS bigint) IS NOT NULL",
        "double": rf"{field} RLIKE r'\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z'",
        "timestamp": f"{field} RLIKE r'{timestamp_pattern}' AND try_cast(left({field}, 10) AS date) IS NOT NULL",
        "boolean": rf"{field} RLIKE r'\A(?i:true|false)\z'",
    }
