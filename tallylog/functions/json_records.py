"""Lenient parsing and canonical serialization of flat JSON records using Spark built-ins."""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylog.errors import InvalidRecordError

_CORRUPT_RECORD_COLUMN = "_unparsed"
_READ_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowUnquotedFieldNames": "true",
    "allowComments": "true",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_BLANK_PATTERN = r"\A[ \t\r\n]*\z"
_NUMBER_PATTERN = r"\A[+-]?([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?\z"
_INVALID_RECORD_MESSAGE = "Invalid record at partition %s, offset %s: %s"

# Characters that consumers expect as \u escapes: those unsafe in HTML, and the two line separators.
_ALWAYS_ESCAPED = "&'<=>\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}"
# Control characters whose \u escape has a hex letter, which Spark writes in upper case.
_LETTER_ESCAPED = "\x0b\x0e\x0f\x1a\x1b\x1c\x1d\x1e\x1f"


@dataclass(frozen=True)
class TextField:
    """A string field ``name`` parsed into ``column``. Numbers and booleans are read as strings."""

    name: str
    column: str

    def convert(self, raw: Column) -> Column:
        """Return the raw string unchanged."""
        return raw


@dataclass(frozen=True)
class IntField:
    """A 32-bit integer field. Accepts ``"4"`` and ``4.0``; rejects bad values with ``fault``."""

    name: str
    column: str
    fault: str

    def convert(self, raw: Column) -> Column:
        """Cast a raw string already validated by :meth:`accepts` to an integer."""
        coerced = raw.try_cast("double").try_cast("int")
        return F.when(_is_plain_number(raw), raw.cast("int")).otherwise(coerced)

    def accepts(self, raw: Column, payload: Column) -> Column:
        """Check whether the value, as written in the payload, is an exact 32-bit integer."""
        # Spark rounds unquoted decimals to doubles, so recover the exact digits from the payload.
        field_pattern = rf"""(?s)\A.*{re.escape(self.name)}["']?\s*:\s*["']?([+-]?[0-9][-+.0-9eE]*)"""
        last_match = F.regexp_extract(payload, field_pattern, 1)
        number = raw.try_cast("double")
        literal = F.when(last_match.try_cast("double") == number, last_match).otherwise(
            raw
        )
        int_part, fraction, exponent = (
            F.regexp_extract(literal, _NUMBER_PATTERN, group) for group in (1, 2, 3)
        )
        num_digits = F.length(F.rtrim(F.concat(int_part, fraction), F.lit("0")))
        decimal_pos = F.greatest(
            F.length(int_part) + F.zeroifnull(exponent.try_cast("double")), F.lit(0)
        )
        is_integer = (
            raw.rlike(_NUMBER_PATTERN)
            & number.try_cast("int").isNotNull()
            & (num_digits <= decimal_pos)
        )
        return F.when(_is_plain_number(raw), True).otherwise(is_integer)


class RecordFormat:
    """A payload schema, with fields in serialization order."""

    def __init__(self, *fields: TextField | IntField):
        self.fields = fields
        self.columns = [field.column for field in fields]

    def only(self, *columns: str) -> RecordFormat:
        """Return a format with the same validation, pruning text fields not in ``columns``."""
        selected_fields = (
            f for f in self.fields if f.column in columns or isinstance(f, IntField)
        )
        return RecordFormat(*selected_fields)

    def parse(self, log_df: DataFrame, payload: Column | None = None) -> DataFrame:
        """Add a typed column per field and a validation error ``reason`` (null for valid rows).

        ``payload`` defaults to ``msg_value``. The reason is ``no_value``, ``blank``, ``not_object``
        or a field's ``fault`` code. All fields of an invalid row are null.
        """
        payload = F.col("msg_value") if payload is None else payload
        field_names = [field.name for field in self.fields] + [_CORRUPT_RECORD_COLUMN]
        parsed = F.from_json(
            payload,
            ", ".join(f"`{name}` STRING" for name in field_names),
            _READ_OPTIONS,
        )
        raw = F.col("_raw")

        missing_reason = F.when(payload.isNull(), "no_value").when(
            payload.rlike(_BLANK_PATTERN), "blank"
        )
        reason = F.when(raw.isNull(), missing_reason.otherwise("not_object"))
        reason = reason.when(raw[_CORRUPT_RECORD_COLUMN].isNotNull(), "not_object")
        reason = reason.otherwise(self._first_fault(raw.getField, payload))

        parsed_df = _with_column_evaluated_once(
            _with_column_evaluated_once(log_df, "_raw", parsed), "reason", reason
        )
        is_valid = F.col("reason").isNull()
        typed_columns = {
            f.column: F.when(is_valid, f.convert(raw[f.name])) for f in self.fields
        }
        return parsed_df.withColumns(typed_columns).drop("_raw")

    def with_field_names(self, log_df: DataFrame) -> DataFrame:
        """Return valid rows with their distinct top-level ``field_names``, declared or not."""
        json_map = F.from_json("msg_value", "MAP<STRING, STRING>", _READ_OPTIONS)
        field_names = F.map_keys("_raw")
        values = F.map_values("_raw")

        def get_last_value(name: str) -> Column:
            position = F.array_position(F.reverse(field_names), name).cast("int")
            return F.get(F.reverse(values), position - 1)

        field_error = self._first_fault(get_last_value, F.col("msg_value"))
        is_valid = F.col("_raw").isNotNull() & field_error.isNull()
        valid_df = _with_column_evaluated_once(log_df, "_raw", json_map).filter(
            is_valid
        )
        return valid_df.withColumn("field_names", F.array_distinct(field_names)).drop(
            "_raw"
        )

    def to_json(self) -> Column:
        """Serialize the typed columns as compact, HTML-safe JSON, omitting null fields."""
        json_col = F.to_json(
            F.struct(*(F.col(f.column).alias(f.name) for f in self.fields))
        )
        all_text = F.concat_ws("", *self.columns)
        needs_escaping = all_text.rlike(f"[{_ALWAYS_ESCAPED}{_LETTER_ESCAPED}]")
        return F.when(needs_escaping, _normalize_escapes(json_col)).otherwise(json_col)

    def _first_fault(self, get_raw: Callable[[str], Column], payload: Column) -> Column:
        field_errors = (
            F.when(
                get_raw(f.name).isNotNull() & ~f.accepts(get_raw(f.name), payload),
                f.fault,
            )
            for f in self.fields
            if isinstance(f, IntField)
        )
        return F.coalesce(*field_errors, F.lit(None).cast("string"))


def fail_on_invalid(parsed_df: DataFrame) -> DataFrame:
    """Make any action fail on an invalid row, regardless of which columns it reads."""
    message = F.format_string(_INVALID_RECORD_MESSAGE, "part_no", "seq", "reason")
    return parsed_df.filter(F.assert_true(F.col("reason").isNull(), message).isNull())


@contextmanager
def reporting_invalid_records() -> Iterator[None]:
    """Re-raise :func:`fail_on_invalid` failures as ``InvalidRecordError``; propagate others."""
    try:
        yield
    except PySparkException as error:
        error_match = re.search(
            _INVALID_RECORD_MESSAGE.replace("%s", r"-?\w+"), str(error)
        )
        if not error_match:
            raise
        raise InvalidRecordError(error_match[0]) from error


def _is_plain_number(raw: Column) -> Column:
    # Fast path: nearly all values are short digit strings, which need no regex.
    return F.octet_length(raw).between(1, 9) & (
        F.btrim(raw, F.lit(string.digits)) == ""
    )


def _with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    # The generator stops Catalyst from inlining the expression into downstream filters. Inlining
    # repeats the work and can make a generated method too large for the JVM to compile.
    return df.withColumn(name, F.explode(F.array(value)))


def _normalize_escapes(json_col: Column) -> Column:
    # Temporarily replace escaped backslashes with NUL, which never appears unescaped in JSON, so
    # that the text following them is not mistaken for an escape sequence.
    replacements = [("\\\\", "\0")]
    replacements += [
        (f"\\u{ord(char):04X}", f"\\u{ord(char):04x}") for char in _LETTER_ESCAPED
    ]
    replacements += [(char, f"\\u{ord(char):04x}") for char in _ALWAYS_ESCAPED]
    replacements += [("\0", "\\\\")]
    for old, new in replacements:
        json_col = F.replace(json_col, F.lit(old), F.lit(new))
    return json_col
