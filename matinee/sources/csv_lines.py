"""Read raw records from CSV files, preserving their exact text.

Files are read line by line so that large files can be split across tasks. Multiline records (those with line breaks
in quoted fields) are then reassembled. Lines are merged only if they form a correctly quoted record, so an unmatched
quote invalidates only its own line, not the rest of the file. A well-formed record that is too large for one row is
returned separately as individual lines, which are never parsed as records.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.operators.ordering import OrderedGroups
from matinee.runtime.scratch import materialize, materialize_with_metrics
from matinee.runtime.tasks import collect_at_most
from matinee.sources.stored import StoredTable

FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",\r\n]*+)'
VALID_RECORD_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"
# Maximum size of a multiline record that a single task will reassemble.
MAX_RECORD_BYTES = 64 << 20
REASON_TOO_LARGE = "record_too_large"
MAX_HEADER_VARIANTS = 100

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = rf'(?:{FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z'
# Match the lines of a correctly quoted multiline record. Continuation and end lines begin inside a quoted field.
_MULTILINE_START_PATTERN = rf"\A{_UNCLOSED_QUOTE_PATTERN}"
_MULTILINE_CONTINUATION_PATTERN = (
    rf'\A{_QUOTED_TEXT_PATTERN}(?:\z|",{_UNCLOSED_QUOTE_PATTERN})'
)
_MULTILINE_END_PATTERN = rf'\A{_QUOTED_TEXT_PATTERN}"(?:,{FIELD_PATTERN})*+\r?\z'


class CsvFiles(NamedTuple):
    """Raw records (``record_id`` and ``csv_text`` without the line terminator) and the files' distinct headers.

    ``oversized`` holds each ``line`` of any records larger than ``MAX_RECORD_BYTES``. To reconstruct such a record,
    sort the lines of its ``record_id`` by ``place`` and concatenate them with line feeds.
    """

    records: DataFrame
    headers: list[str]
    oversized: DataFrame | None


def read_files(spark: SparkSession, path: str) -> CsvFiles:
    raw_lines = spark.read.text(path, lineSep="\n").select(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"),
        F.col("value").rlike(_MULTILINE_START_PATTERN).alias("opens"),
    )
    lines, metrics = materialize_with_metrics(raw_lines, n_opening="count_if(opens)")
    assembled_df, oversized = _joined(lines) if metrics["n_opening"] else (lines, None)
    text = r"if(endswith(line, '\r'), left(line, length(line) - 1), line) AS csv_text"
    records = assembled_df.selectExpr("row AS record_id", text)

    first_block_lines = lines.filter(r"block = 0 AND line NOT IN ('', '\r')")
    header_ids = first_block_lines.groupBy("file").agg(F.min("row").alias("record_id"))
    if (
        oversized is not None
        and not oversized.join(header_ids, "record_id", "left_semi").isEmpty()
    ):
        raise ValueError(f"a header in {path} has more than {MAX_RECORD_BYTES} bytes")
    header_variants = (
        records.join(header_ids, "record_id", "left_semi").select("csv_text").distinct()
    )
    headers = [
        header
        for (header,) in collect_at_most(
            header_variants, MAX_HEADER_VARIANTS, "headers"
        )
    ]
    return CsvFiles(records, headers, oversized)


def quarantine_oversized_records(
    oversized: DataFrame, table: StoredTable | None
) -> DataFrame:
    """Write oversized records to ``table``, if given, and return each ``record_id``, first line and ``reason``."""
    lines = table.write(oversized) if table else oversized
    return lines.filter("place.row = record_id").selectExpr(
        "record_id", "line AS csv_text", f"'{REASON_TOO_LARGE}' AS reason"
    )


def _joined(lines: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Reassemble multiline records from their lines.

    A start line is merged with its continuation lines only if the next boundary line (``is_mark``, any line that is
    not a continuation) closes the record. An end line can also match the start pattern, so in a run of such boundary
    lines, every second one closes a record.

    Returns the records keyed by their first ``row``, and the lines of any oversized records.
    """
    line = F.col("line")
    position_sql = "struct(block, row)"
    classified_df = lines.withColumns(
        {
            "is_mark": ~line.rlike(_MULTILINE_CONTINUATION_PATTERN),
            "closes": line.rlike(_MULTILINE_END_PATTERN),
        }
    )
    lines_with_start = (
        OrderedGroups.of(classified_df, ["file"], ["block", "row"])
        .preceding(
            last=("max", f"if(is_mark, struct({position_sql} AS place, opens), NULL)"),
            n_marks=("sum", "int(is_mark)"),
        )
        .derive(
            n_marks="n_marks + int(is_mark)",
            follows_opening="coalesce(last.opens, false)",
        )
        .running(
            chain_start=(
                "max",
                "if(is_mark AND NOT (closes AND follows_opening), n_marks, 0)",
            )
        )
        .derive(is_closed="(n_marks - chain_start) % 2 = 1")
        .derive(
            start=f"if(follows_opening AND is_mark = is_closed, last.place, if(opens, {position_sql}, NULL))"
        )
        .rows
    )
    lines_with_start = materialize(
        lines_with_start.selectExpr(
            "file", "block", "row", "line", "start", "is_closed"
        )
    )
    fragments = lines_with_start.filter("start IS NOT NULL")
    status_sql = f"if(bool_or(is_closed), if(sum(octet_length(line) + 1) > {MAX_RECORD_BYTES}, 'aside', 'whole'), 'stray')"
    record_statuses, metrics = materialize_with_metrics(
        fragments.groupBy("file", "start").agg(F.expr(status_sql).alias("fate")),
        n_aside="count_if(fate = 'aside')",
    )
    fragments = fragments.join(record_statuses, ["file", "start"])
    text = F.expr(
        r"array_join(sort_array(collect_list(struct(block, row, line))).line, '\n') AS line"
    )
    multiline_records = (
        fragments.filter("fate = 'whole'").groupBy("start.row").agg(text)
    )
    unclosed_lines = fragments.filter("fate = 'stray'").select("row", "line")
    records = materialize(multiline_records.union(unclosed_lines)).union(
        lines_with_start.filter("start IS NULL").select("row", "line")
    )
    oversized = fragments.filter("fate = 'aside'").selectExpr(
        "start.row AS record_id", f"{position_sql} AS place", "line"
    )
    return records, oversized if metrics["n_aside"] else None
