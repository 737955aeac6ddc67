"""Load CSV feeds into typed tables and quarantine invalid records.

Fields are comma-separated and may be double-quoted, with embedded quotes escaped by doubling. Backslashes are literal
and whitespace is not trimmed. Records are parsed with Spark's CSV reader. Because both the reader and ``cast`` are
lenient with malformed input, quoting and number formats are validated here before a record is accepted.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.dates import ISO_DATE
from matinee.functions.ratings import RATING_SCALE
from matinee.functions.text import parse_genres
from matinee.runtime.scratch import materialize
from matinee.runtime.tasks import run_concurrently
from matinee.sources.csv_lines import (
    FIELD_PATTERN,
    VALID_RECORD_PATTERN,
    read_files,
    quarantine_oversized_records,
)
from matinee.sources.stored import StoredTable

CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    # If unset, this defaults to the NUL character, which would then be dropped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Accepted formats for typed fields.
DIGITS_PATTERN = "[0-9]+"
INTEGER_PATTERN = "-?[0-9]+"
DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
BOOLEAN_PATTERN = "(?i)true|false"
TIMESTAMP_PATTERN = f"{ISO_DATE} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"


@dataclass(frozen=True)
class CsvField:
    """A CSV column's header name, output name and type, and validation rules."""

    heading: str
    name: str
    type: str = "string"
    pattern: str | None = None
    required: bool = False
    bounds: tuple[float, float] | None = None

    @property
    def _text(self) -> str:
        return f"nullif(fields.{self.name}, '')"

    def value(self) -> Column:
        if self.type == "array<string>":
            return parse_genres(self._text).alias(self.name)
        return F.expr(f"try_cast({self._text} AS {self.type}) AS {self.name}")

    def faults(self) -> dict[str, str]:
        """Map each rejection reason for this field to the SQL condition that triggers it."""
        error_conditions = {}
        cast_sql = f"try_cast({self._text} AS {self.type})"
        if self.required:
            error_conditions[f"missing_{self.name}"] = f"{self._text} IS NULL"
        if self.pattern:
            is_castable = (
                f"abs({cast_sql}) < double('inf')"
                if self.type == "double"
                else f"{cast_sql} IS NOT NULL"
            )
            matches_pattern = rf"{self._text} RLIKE r'\A(?:{self.pattern})\z'"
            error_conditions[f"invalid_{self.name}"] = (
                f"{self._text} IS NOT NULL AND NOT ({matches_pattern} AND {is_castable})"
            )
        if self.bounds:
            error_conditions[f"{self.name}_out_of_range"] = (
                f"{cast_sql} NOT BETWEEN {self.bounds[0]} AND {self.bounds[1]}"
            )
        return error_conditions


_USER_ID_FIELD = CsvField("userId", "user_id", "bigint", DIGITS_PATTERN, required=True)
_MOVIE_ID_FIELD = CsvField(
    "movieId", "movie_id", "bigint", DIGITS_PATTERN, required=True
)

# The columns of each feed, in file order.
FEED_SCHEMAS = {
    "ratings": (
        _USER_ID_FIELD,
        _MOVIE_ID_FIELD,
        CsvField(
            "rating",
            "rating",
            "double",
            DECIMAL_PATTERN,
            required=True,
            bounds=RATING_SCALE,
        ),
        CsvField(
            "timestamp", "rated_at", "timestamp_ntz", TIMESTAMP_PATTERN, required=True
        ),
    ),
    "tags": (
        _USER_ID_FIELD,
        _MOVIE_ID_FIELD,
        CsvField("tag", "tag"),
        CsvField(
            "timestamp", "tagged_at", "timestamp_ntz", TIMESTAMP_PATTERN, required=True
        ),
    ),
    "movies": (
        _MOVIE_ID_FIELD,
        CsvField("title", "title", required=True),
        CsvField("genres", "genres", "array<string>"),
    ),
    "links": (
        _MOVIE_ID_FIELD,
        CsvField("imdbId", "external_id", "bigint", DIGITS_PATTERN, required=True),
        CsvField("tmdbId", "meta_id", "bigint", DIGITS_PATTERN),
    ),
    "meta": (
        CsvField("id", "meta_id", "bigint", INTEGER_PATTERN, required=True),
        CsvField("adult", "adult", "boolean", BOOLEAN_PATTERN),
        CsvField("release_date", "release_date"),
        CsvField("overview", "overview"),
        CsvField("budget", "budget", "bigint", INTEGER_PATTERN),
        CsvField("title", "title"),
        CsvField("original_language", "original_language"),
        CsvField("revenue", "revenue", "bigint", INTEGER_PATTERN),
        CsvField("runtime", "runtime", "int", INTEGER_PATTERN),
        CsvField("vote_average", "vote_average", "double", DECIMAL_PATTERN),
        CsvField("vote_count", "vote_count", "bigint", INTEGER_PATTERN),
        CsvField("popularity", "popularity", "double", DECIMAL_PATTERN),
    ),
}


def validate_records(
    records: DataFrame, feed: str, headers: Sequence[str] = ()
) -> DataFrame:
    """Parse, validate and cast raw CSV records (``csv_text``), skipping empty records and headers.

    The result has the feed's columns and a ``reason``, which is null for valid records. Rejected records keep their
    ``csv_text``. Pass the raw header variants in ``headers`` if the header differs from the feed's default, for
    example by having extra columns.
    """
    fields = FEED_SCHEMAS[feed]
    headers = list(headers) or [",".join(field.heading for field in fields)]
    headings, *other_headings = (next(csv.reader([header])) for header in headers)
    if missing := [field.heading for field in fields if field.heading not in headings]:
        raise ValueError(f"the header {headers[0]!r} lacks the columns {missing}")
    if any(other != headings for other in other_headings):
        raise ValueError(f"the files have different headers: {headers}")

    text = F.col("csv_text")
    parse_error = F.when(
        text.rlike(rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{len(headings) - 1}}}\z"),
        None,
    ).otherwise(
        F.when(text.rlike(VALID_RECORD_PATTERN), "field_count").otherwise(
            "unsound_quoting"
        )
    )
    # The reader treats a trailing NUL character as end of input, so append a dummy field to each record.
    names_by_index = {headings.index(field.heading): field.name for field in fields}
    schema = ", ".join(
        f"{names_by_index.get(index, f'spare_{index}')} string"
        for index in range(len(headings) + 1)
    )
    parsed_fields = F.from_csv(F.concat(text, F.lit(",")), schema, CSV_OPTIONS)
    data_df = records.filter(~text.isin("", *headers))
    return _cast_and_validate(
        data_df.select(
            "csv_text", parsed_fields.alias("fields"), parse_error.alias("shape_fault")
        ),
        fields,
    )


def validate_files(
    spark: SparkSession,
    path: str,
    feed: str,
    oversized_table: StoredTable | None = None,
) -> DataFrame:
    """Run ``validate_records`` on CSV files with headers. Columns are matched by name; extra columns are ignored.

    An oversized record is rejected with its first line as ``csv_text``, and all its lines are written to
    ``oversized_table``.
    """
    files = read_files(spark, path)
    validated_df = validate_records(files.records, feed, files.headers)
    if files.oversized is None:
        return validated_df
    return validated_df.unionByName(
        quarantine_oversized_records(files.oversized, oversized_table).drop(
            "record_id"
        ),
        allowMissingColumns=True,
    )


def rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return the raw text and ``reason`` of each rejected record."""
    return validated_df.filter("reason IS NOT NULL").select("csv_text", "reason")


def load_validated_records(
    validated_df: DataFrame, table: StoredTable, quarantine: StoredTable
) -> DataFrame:
    """Write valid rows to ``table`` and rejected records to ``quarantine``, then return the stored valid rows."""
    validated_df = materialize(validated_df)
    accepted_df, _ = run_concurrently(
        validated_df.sparkSession,
        lambda: table.write(
            validated_df.filter("reason IS NULL").drop("reason", "csv_text")
        ),
        lambda: quarantine.write(rejected_records(validated_df)),
    )
    return accepted_df


def _cast_and_validate(parsed_df: DataFrame, fields: tuple[CsvField, ...]) -> DataFrame:
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for field in fields
        for reason, condition in field.faults().items()
    )
    validated_df = parsed_df.selectExpr(
        "*", f"coalesce(shape_fault, CASE {cases} END) AS reason"
    )
    return validated_df.select(
        *[field.value() for field in fields],
        "reason",
        F.expr("if(reason IS NULL, NULL, csv_text) AS csv_text"),
    )
