"""Feed definitions: the file format and declared fields of an upstream source."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshelf.functions.raw_values import TEXT
from tallyshelf.operators.conform import (
    PROBLEM_TYPE,
    PROBLEMS,
    RAW_RECORD,
    Field,
    conform,
)
from tallyshelf.sources.files import repartition_if_small
from tallyshelf.sources.formats import ORIGIN_COLUMNS, FileFormat, scan_records

UNREADABLE = "unreadable"


@dataclass(frozen=True)
class Feed:
    name: str
    file_format: FileFormat
    fields: Sequence[Field]
    defaults: Mapping[str, float | bool] = field(default_factory=dict)
    """Default values for keys that are missing from every record in a file."""

    @property
    def columns(self) -> list[str]:
        return [field_spec.name for field_spec in self.fields]

    @property
    def keys(self) -> list[str]:
        return list(dict.fromkeys(field_spec.key for field_spec in self.fields))

    def parse(self, files_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Parse files into one typed row per record, valid or not, and one per unreadable file.

        The output has ``source``, the origin columns, the file's ``keep`` columns and the columns
        produced by ``conform``. Requires no shuffle and also works on a streaming DataFrame.
        """
        untyped = {
            field_spec.key for field_spec in self.fields if field_spec.reading != TEXT
        }
        records_df = scan_records(
            files_df, self.file_format, self.keys, untyped, self.defaults, keep
        )
        unreadable_problem = F.struct(F.lit(None), F.lit(UNREADABLE), F.lit(None)).cast(
            PROBLEM_TYPE
        )
        is_record = F.isnotnull("record_no")
        return conform(records_df, self.fields, keep=[*ORIGIN_COLUMNS, *keep]).select(
            F.lit(self.name).alias("source"),
            *ORIGIN_COLUMNS,
            *keep,
            *self.columns,
            F.when(is_record, F.col(PROBLEMS))
            .otherwise(F.array(unreadable_problem))
            .alias(PROBLEMS),
            F.when(is_record, F.col(RAW_RECORD)).alias(RAW_RECORD),
        )


class Delivery(NamedTuple):
    """A set of input files for one feed."""

    feed: Feed
    files: DataFrame

    def parse(self) -> DataFrame:
        return self.feed.parse(repartition_if_small(self.files))


def filter_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed records that passed validation."""
    return parsed_df.filter(F.isnull(PROBLEMS)).drop(PROBLEMS, RAW_RECORD)


def build_quarantine_rows(parsed_df: DataFrame) -> DataFrame:
    """Return one quarantine row per unreadable file and per invalid value in a rejected record."""
    return parsed_df.select("source", *ORIGIN_COLUMNS, F.inline(PROBLEMS), RAW_RECORD)
