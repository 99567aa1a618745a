"""Conform loosely typed records to a declared schema."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshelf.functions.raw_values import TEXT, RawValue, ValueParser
from tallyshelf.operators.relational import replace_nan_with_null

PROBLEMS = "problems"
RAW_RECORD = "raw_record"
PROBLEM_TYPE = "struct<field: string, reason: string, raw_text: string>"
MISSING = "missing"
MALFORMED = "malformed"


@dataclass(frozen=True)
class Field:
    """One column of a declared schema, and how to parse it from a record."""

    name: str
    reading: ValueParser = TEXT
    source_key: str | None = None
    """The field's key in the source record, if different from ``name``."""
    checked_when: Callable[[], Column] | None = None
    """Returns the condition for validating the field. If unmet, unparseable values become null."""

    @property
    def key(self) -> str:
        return self.source_key or self.name


def conform(
    df: DataFrame, fields: Sequence[Field], keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns, the parsed ``fields``, ``PROBLEMS`` and ``RAW_RECORD``.

    The last two are null for a valid record. For an invalid one they hold all validation errors and
    the raw text of each declared field as JSON. Undeclared columns are dropped, a declared column
    absent from ``df`` is treated as missing in every record, and NaN becomes null.
    """
    raw_values = _extract_raw_values(df, [field.key for field in fields])
    fields_by_alias = {f"_value_{index}": field for index, field in enumerate(fields)}
    parsed_cols = [
        field.reading.read(raw_values[field.key]).alias(alias)
        for alias, field in fields_by_alias.items()
    ]
    # A one-row generator stops Spark from inlining the parsing into downstream filters. It also
    # puts the parsers in their own generated method, which is small enough for the JVM to compile.
    parsed_df = df.select(F.inline(F.array(F.struct("*", *parsed_cols))))

    checks = [F.lit(None).cast(PROBLEM_TYPE)]
    for alias, field in fields_by_alias.items():
        if field.reading.checked:
            checks.append(_validate_field(field, raw_values[field.key], alias))
    is_invalid = F.isnotnull(F.coalesce(*checks))
    raw_record = F.struct(
        *(F.coalesce(*value).alias(key) for key, value in raw_values.items())
    )
    validated_df = parsed_df.select(
        *keep,
        *fields_by_alias,
        F.when(is_invalid, F.array_compact(F.array(*checks))),
        F.when(is_invalid, F.to_json(raw_record)),
    )
    return replace_nan_with_null(
        validated_df.toDF(
            *keep, *(field.name for field in fields), PROBLEMS, RAW_RECORD
        )
    )


def default_missing_columns(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add defaults for columns missing from ``df``. Nulls in existing columns are preserved."""
    missing = {
        name: value for name, value in defaults.items() if name not in df.columns
    }
    return df.withColumns(missing)


def _validate_field(field: Field, raw: RawValue, parsed_col: str) -> Column:
    """Return the validation error for one field of a record, or null if it is valid."""
    is_present = F.isnotnull(F.coalesce(*raw))
    is_invalid = F.isnull(parsed_col)
    if not field.reading.required:
        is_invalid &= is_present
    if field.checked_when:
        is_invalid &= field.checked_when()
    reason = F.when(is_present, MALFORMED).otherwise(MISSING)
    return F.when(
        is_invalid, F.struct(F.lit(field.key), reason, raw.text).cast(PROBLEM_TYPE)
    )


def _extract_raw_values(df: DataFrame, keys: Sequence[str]) -> dict[str, RawValue]:
    """Extract raw values from string, numeric, boolean or (``text``, ``literal``) struct columns."""
    dtypes = dict(df.dtypes)
    null_string = F.lit(None).cast("string")

    def extract_value(key: str) -> RawValue:
        if key not in dtypes:
            return RawValue(null_string, null_string)
        column = F.col("`" + key.replace("`", "``") + "`")
        if dtypes[key] == "string":
            return RawValue(column, null_string)
        if dtypes[key].startswith("struct"):
            return RawValue(column["text"], column["literal"])
        number = column.cast("int") if dtypes[key] == "boolean" else column
        return RawValue(null_string, number.cast("string"))

    return {key: extract_value(key) for key in keys}
