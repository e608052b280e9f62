"""Strict string parsers. Invalid input returns null; it never fails a job or is evaluated as code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    rtrim,
    size,
    split,
    substring_index,
    transform,
    when,
    xxhash64,
)

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_INTEGER = r"-?[0-9]++(?:\.0)?"

# Possessive quantifiers prevent a stack overflow in the regex engine on very long values.
_WHITESPACE = r"[ \t\r\n]*+"
_LIST_ITEM = rf"-?(?:0|[1-9][0-9]*+){_WHITESPACE}"
_INTEGER_LIST = rf"{_WHITESPACE}\[{_WHITESPACE}(?:{_LIST_ITEM}(?:,{_WHITESPACE}{_LIST_ITEM})*+)?\]{_WHITESPACE}"
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def _full_match_or_null(text: Column, pattern: str) -> Column:
    """Return the text if it fully matches the pattern, otherwise null."""
    return when(text.rlike(rf"\A{pattern}\z"), text)


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in the exact format ``yyyy-MM-dd``."""
    return _full_match_or_null(text, _DATE).try_cast("date")


def parse_value(text: Column, data_type: str) -> Column:
    """Convert text to the Spark type ``data_type``.

    Integers may end in ``.0``, which is how dataframe tools write an integer column containing nulls.
    """
    if data_type in ("int", "bigint"):
        return substring_index(_full_match_or_null(text, _INTEGER), ".", 1).try_cast(
            data_type
        )
    if data_type == "boolean":
        return _full_match_or_null(text, "(?i:true|false)").try_cast(data_type)
    if data_type == "timestamp_ntz":
        return _full_match_or_null(text, f"{_DATE} {_TIME}").try_cast(data_type)
    if data_type == "date":
        return parse_date(text)
    return text.try_cast(data_type)


def parse_integer_list(text: Column) -> Column:
    """Parse a JSON array of integers such as ``[203, 211]``. Items that overflow 32 bits become null."""
    items = regexp_extract_all(
        _full_match_or_null(text, _INTEGER_LIST), lit("-?[0-9]+"), 0
    )
    return transform(items, lambda item: item.try_cast("int"))


def first_list_item(text: Column) -> Column:
    """Return the first item of a JSON array of integers, without building the array."""
    return regexp_substr(
        _full_match_or_null(text, _INTEGER_LIST), lit("-?[0-9]+")
    ).try_cast("int")


def split_csv_line(line: Column) -> Column:
    """Split a CSV record into unquoted fields. Returns null if any field is malformed."""

    def unquote(field: Column) -> Column:
        return replace(regexp_replace(field, r'\A"|"\z', ""), lit('""'), lit('"'))

    terminated_line = _full_match_or_null(
        concat(line, lit(",")), f"(?:{_CSV_FIELD},)++"
    )
    fields = transform(
        regexp_extract_all(terminated_line, lit(f"({_CSV_FIELD}),"), 1), unquote
    )
    return when(line.contains('"'), fields).otherwise(split(line, ","))


def parse_json_object(text: Column, fields: str = "") -> Column:
    """Parse the declared ``fields`` from one complete, valid JSON object. Returns null for any other text.

    ``from_json`` alone returns partial results for a truncated document and ignores anything after
    the first value. The text is therefore parsed inside an envelope with a trailing checksum field.
    The checksum is the text's own hash, so the text cannot embed it to spoof the end of the envelope.
    """
    checksum = xxhash64(text)
    envelope = from_json(
        concat(
            lit('{"content":['),
            text,
            lit('],"seal":'),
            checksum.cast("string"),
            lit("}"),
        ),
        f"content array<struct<{fields}>>, seal bigint, damaged string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_content(parsed: Column) -> Column:
        is_valid = (parsed["seal"] == checksum) & parsed["damaged"].isNull()
        return when(is_valid & (size(parsed["content"]) == 1), parsed["content"][0])

    # Bind the envelope to a lambda variable so it is parsed once, however often it is referenced.
    return transform(array(envelope), extract_content)[0]


def varchar_length(text: Column) -> Column:
    """Return the length that counts against a VARCHAR limit: code points, excluding trailing spaces."""
    return length(rtrim(text))
