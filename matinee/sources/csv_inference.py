"""CSV schema inference: column names come from the header, and each column's type is inferred from all its values.

Quoting rules match ``csv_feeds``. Records are parsed once, and a single aggregation infers all column types.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count
from pathlib import PurePosixPath
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.runtime.arrays import create_small_dataframe
from matinee.runtime.scratch import materialize, materialize_with_metrics
from matinee.runtime.tasks import collect_at_most
from matinee.sources.csv_lines import (
    FIELD_PATTERN,
    VALID_RECORD_PATTERN,
    read_files,
    quarantine_oversized_records,
)
from matinee.sources.stored import StoredTable

MISSING_MARKERS = ("NaN", "n/a")
MAX_FEEDS = 10_000
MAX_HEADER_BYTES = 16 << 20
TYPES = ("bigint", "double", "boolean", "string")
CELL_SCHEMA = (
    "record_id bigint, column_no int, column_name string, column_type string, "
    + ", ".join(f"{dtype}_value {dtype}" for dtype in TYPES)
)
# The predicate a value must satisfy for each type, in order of precedence. The fallback type is string.
_TYPE_PREDICATES = {
    "bigint": r"value RLIKE r'\A[+-]?[0-9]++\z' AND try_cast(value AS bigint) IS NOT NULL",
    "double": (
        r"value RLIKE r'\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z' "
        "AND abs(try_cast(value AS double)) < double('inf')"
    ),
    "boolean": r"value RLIKE r'(?i)\A(true|false)\z'",
}


class InferredColumn(NamedTuple):
    """A column's 1-based position, original header name and inferred type."""

    number: int
    heading: str
    type: str


@dataclass(frozen=True)
class InferredCsv:
    """Inferred ``columns`` per feed, and all feeds' ``records`` with parsed ``values`` or a rejection ``reason``."""

    columns: dict[str, list[InferredColumn]]
    records: DataFrame

    @classmethod
    def of(
        cls,
        records: DataFrame,
        include_columns: Sequence[str] | None = None,
        null_values: Sequence[str] = MISSING_MARKERS,
    ) -> InferredCsv:
        """Infer schemas from rows of ``feed``, ``record_id`` and ``csv_text``, where each feed represents one file.

        A feed's first correctly quoted record is its header. Empty records and repeated headers are skipped. Records
        with too many fields are rejected, and those with too few are padded with nulls. Fields that are empty or in
        ``null_values`` become null, and all-null columns default to double. If ``include_columns`` is given, only
        columns with those header names are kept.
        """
        text = F.col("csv_text")
        raw_fields = F.regexp_extract_all(
            F.concat(text, F.lit(",")), F.lit(rf"\G({FIELD_PATTERN}),"), 1
        )
        fields = F.when(
            text.rlike(VALID_RECORD_PATTERN), F.transform(raw_fields, _unquote)
        ).alias("fields")
        parsed_df = materialize(
            records.filter(text != "").select("feed", "record_id", text, fields)
        )
        headers = _collect_headers(parsed_df)
        if missing_columns := set(include_columns or ()) - {
            heading for header in headers.values() for heading in header
        }:
            raise ValueError(f"no header has the columns {sorted(missing_columns)}")

        headers_df = F.broadcast(
            create_small_dataframe(
                records.sparkSession,
                headers.items(),
                "feed string, header array<string>",
            )
        )
        data_df = parsed_df.join(headers_df, "feed", "left").filter(
            "fields IS NULL OR fields != header"
        )
        reason = "if(fields IS NULL, 'unsound_quoting', if(size(fields) > size(header), 'field_count', NULL))"
        values = F.transform(
            "fields", lambda field: F.when(~field.isin("", *null_values), field)
        )
        validated_df = data_df.select(
            "feed",
            "record_id",
            text,
            values.alias("values"),
            F.expr(reason).alias("reason"),
        )
        types = _infer_column_types(validated_df.filter("reason IS NULL"))
        columns = {
            feed: [
                InferredColumn(index + 1, heading, types.get((feed, index), "double"))
                for index, heading in enumerate(header)
                if include_columns is None or heading in include_columns
            ]
            for feed, header in headers.items()
        }
        return cls(
            {
                feed: feed_columns
                for feed, feed_columns in columns.items()
                if feed_columns
            },
            validated_df,
        )

    @classmethod
    def of_files(
        cls,
        spark: SparkSession,
        path: str,
        include_columns: Sequence[str] | None = None,
        null_values: Sequence[str] = MISSING_MARKERS,
        oversized_table: StoredTable | None = None,
    ) -> InferredCsv:
        """Infer the schema of a file, or a folder of files with the same header, as one feed named after the path.

        An oversized record is rejected with its first line as ``csv_text``, and all its lines are written to
        ``oversized_table``.
        """
        files = read_files(spark, path)
        feed = F.lit(PurePosixPath(path).stem)
        if len({tuple(next(csv.reader([header]))) for header in files.headers}) > 1:
            raise ValueError(f"the files have different headers: {files.headers}")
        # Record IDs follow input partition order, so give the header ID -1 to make it sort first.
        header_df = create_small_dataframe(
            spark,
            [(-1, header) for header in files.headers[:1]],
            "record_id bigint, csv_text string",
        )
        records = header_df.filter(F.col("csv_text").rlike(VALID_RECORD_PATTERN)).union(
            files.records
        )
        inferred = cls.of(
            records.withColumn("feed", feed), include_columns, null_values
        )
        if files.oversized is None:
            return inferred
        quarantined_df = quarantine_oversized_records(
            files.oversized, oversized_table
        ).withColumn("feed", feed)
        return cls(
            inferred.columns,
            inferred.records.unionByName(quarantined_df, allowMissingColumns=True),
        )

    def table(self, feed: str) -> DataFrame:
        """Return a feed's valid records as ``record_id`` plus its typed columns.

        Columns use their header names, with a numeric suffix if the name is empty or already in use. The original
        header name and position are preserved in the column metadata.
        """
        used_names, typed_columns = {"", "record_id"}, []
        for column in self.columns[feed]:
            candidate_names = (
                f"{column.heading}_{suffix}" if suffix else column.heading
                for suffix in count()
            )
            name = next(
                name for name in candidate_names if name.lower() not in used_names
            )
            used_names.add(name.lower())
            typed_columns.append(
                F.get("values", column.number - 1)
                .cast(column.type)
                .alias(name, metadata=column._asdict())
            )
        return self.records.filter((F.col("feed") == feed) & F.isnull("reason")).select(
            "record_id", *typed_columns
        )

    def rejected(self) -> DataFrame:
        """Return the ``feed``, ``record_id``, raw ``csv_text`` and ``reason`` of each rejected record."""
        return self.records.filter("reason IS NOT NULL").drop("values")


def cells(df: DataFrame) -> DataFrame:
    """Unpivot an ``InferredCsv`` table to ``CELL_SCHEMA``, so that tables with different schemas can be unioned."""

    def build_cell_struct(index: int, column: InferredColumn) -> Column:
        values = [
            (F.col(f"_{index}") if dtype == column.type else F.lit(None)).cast(dtype)
            for dtype in TYPES
        ]
        struct_fields = [*map(F.lit, column), *values]
        return F.struct(
            [
                field.alias(f"_{field_index}")
                for field_index, field in enumerate(struct_fields)
            ]
        )

    columns = [InferredColumn(**field.metadata) for field in df.schema[1:]]
    renamed_df = df.toDF("record_id", *[f"_{index}" for index in range(len(columns))])
    unpivoted_df = renamed_df.select(
        "record_id",
        F.inline(
            F.array(
                [
                    build_cell_struct(*indexed_column)
                    for indexed_column in enumerate(columns)
                ]
            )
        ),
    )
    return unpivoted_df.toDF(
        *[column_ddl.split()[0] for column_ddl in CELL_SCHEMA.split(", ")]
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _collect_headers(parsed_df: DataFrame) -> dict[str, list[str]]:
    header_ids = (
        parsed_df.filter("fields IS NOT NULL")
        .groupBy("feed")
        .agg(F.min("record_id").alias("record_id"))
    )
    headers_df, metrics = materialize_with_metrics(
        parsed_df.join(header_ids, ["feed", "record_id"], "left_semi"),
        n_bytes="coalesce(sum(octet_length(csv_text)), 0)",
    )
    if metrics["n_bytes"] > MAX_HEADER_BYTES:
        raise ValueError(f"the headers take more than {MAX_HEADER_BYTES} bytes")
    return dict(
        collect_at_most(headers_df.select("feed", "fields"), MAX_FEEDS, "feeds")
    )


def _infer_column_types(accepted_df: DataFrame) -> dict[tuple[str, int], str]:
    """Return inferred types keyed by feed and column index, omitting all-null columns."""
    values = accepted_df.selectExpr(
        "feed", "posexplode(values) AS (place, value)"
    ).filter("value IS NOT NULL")
    cases = " ".join(
        f"WHEN bool_and({predicate}) THEN '{dtype}'"
        for dtype, predicate in _TYPE_PREDICATES.items()
    )
    types_df = values.groupBy("feed", "place").agg(
        F.expr(f"CASE {cases} ELSE 'string' END")
    )
    return {(feed, index): dtype for feed, index, dtype in types_df.collect()}
