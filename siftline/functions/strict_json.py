"""Strict JSON parsing on top of Spark's lenient parser. Functions take and return SQL expressions."""

_STRICT = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"


def _parse_to_end(text: str, element_type: str, sentinel: str) -> str:
    """Parse ``[text, sentinel]`` as a JSON array.

    Spark ignores trailing content after the first value. The sentinel contains the hash of the text, so
    finding it as the second element proves that the text is exactly one value.
    """
    return f"from_json(concat('[', {text}, ',', {sentinel}, ']'), 'array<{element_type}>', {_STRICT})"


def parse_object(text: str, fields_ddl: str) -> str:
    """Parse the given top-level fields for ``extract_object``. Keys are case-sensitive; the last duplicate wins."""
    return _parse_to_end(
        text,
        f"struct<{fields_ddl}, _end bigint>",
        f"""'{{"_end":', xxhash64({text}), '}}'""",
    )


def extract_object(parsed: str, text: str) -> str:
    """Extract the struct from a ``parse_object`` result; null unless the text is exactly one JSON object."""
    return f"if(get({parsed}, 1)._end = xxhash64({text}), {parsed}[0], NULL)"


def is_json(text: str) -> str:
    """Check whether the text is exactly one JSON value of any type."""
    sentinel = f"CAST(xxhash64({text}) AS string)"
    return f"(get({_parse_to_end(text, 'string', sentinel)}, 1) <=> {sentinel})"


def as_string(variant: str) -> str:
    """Cast a variant to string if it is a JSON string; otherwise return null."""
    return f"if(schema_of_variant({variant}) = 'STRING', try_cast({variant} AS string), NULL)"


def as_integer(variant: str) -> str:
    """Cast a variant to bigint if it is a JSON integer that fits in 64 bits; otherwise return null."""
    return f"if(schema_of_variant({variant}) = 'BIGINT', try_cast({variant} AS bigint), NULL)"


def as_number(variant: str) -> str:
    """Cast a variant to double if it is any JSON number; otherwise return null."""
    is_number = f"schema_of_variant({variant}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"
    return f"if({is_number}, try_cast({variant} AS double), NULL)"
