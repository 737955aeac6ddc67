"""Output tables with atomic commits, which stay readable during a write and after a failed one.

Every write goes to a new numbered Parquet folder, a *part*, and is committed by publishing its marker file. The
marker lists the table's active parts. Nothing is overwritten or deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import re
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matinee.operators.key_ranges import prefilter_by_key_ranges
from matinee.operators.latest import get_latest_rows
from matinee.operators.profiling import require_unique_key
from matinee.runtime.files import Folder

MARKER_FILE = "_table.json"
PARTS_PER_MERGE = 8
# A Parquet page is the smallest unit that a lookup reads from a sorted part.
ROWS_PER_SORTED_PAGE = 2_000


class StoredTable:
    """A Parquet table with atomic overwrites and appends. Its files can optionally be ``sorted_by`` a key."""

    def __init__(self, spark: SparkSession, path: str, sorted_by: str | None = None):
        self.spark, self.sorted_by = spark, sorted_by
        self.folder = Folder(spark, path)

    def exists(self) -> bool:
        return self._marker() is not None

    def notes(self) -> dict[str, Any]:
        """Return the metadata recorded with the latest commit, or an empty dict if there is none."""
        return (self._marker() or {}).get("notes", {})

    def read(self) -> DataFrame:
        marker = self._required_marker()
        return self._combine(marker, list(marker["parts"]))

    def read_near(self, batch: DataFrame) -> DataFrame:
        """Return a superset of the rows whose ``sorted_by`` key is in ``batch``. Small batches skip most data."""
        return prefilter_by_key_ranges(self.read(), batch, self.sorted_by)

    def attachment(self, name: str) -> Any:
        """Load a JSON sidecar file stored by ``write``."""
        return json.loads(
            self.folder.read(f"{min(self._required_marker()['parts'])}/_{name}.json")
        )

    def write(
        self,
        df: DataFrame,
        notes: dict[str, Any] | None = None,
        attachments: dict[str, Any] | None = None,
    ) -> DataFrame:
        """Replace the table's contents and return a DataFrame that reads the written data."""
        marker = self._commit(df, {}, 0, notes, attachments)
        return self._scan(marker, list(marker["parts"]))

    def append(self, df: DataFrame, notes: dict[str, Any] | None = None) -> None:
        """Append rows, committing them atomically with the new ``notes``.

        Uses tiered compaction: parts are merged once a level has ``PARTS_PER_MERGE`` of them. Both the part count and
        write amplification therefore grow logarithmically with the number of appends.
        """
        marker = self._commit(df, (self._marker() or {}).get("parts", {}), 0, notes)
        level = 0
        while (
            len(
                level_parts := [
                    part
                    for part, part_level in marker["parts"].items()
                    if part_level == level
                ]
            )
            >= PARTS_PER_MERGE
        ):
            retained_parts = {
                part: part_level
                for part, part_level in marker["parts"].items()
                if part < min(level_parts)
            }
            level += 1
            compacted_df = self._combine(
                marker, [part for part in marker["parts"] if part not in retained_parts]
            )
            if self.sorted_by:
                # Give each file one key range. The row hash lets a hot key span several files.
                compacted_df = compacted_df.repartitionByRange(
                    self.sorted_by, F.xxhash64(*compacted_df.columns)
                )
            marker = self._commit(compacted_df, retained_parts, level, notes)

    def unused_paths(self) -> list[str]:
        """List superseded and uncommitted parts, which are safe to delete once no job is using the table."""
        active_parts = (self._marker() or {}).get("parts", {})
        return [
            f"{self.folder.path}/{part}"
            for part in self._all_parts()
            if part not in active_parts
        ]

    def _all_parts(self) -> list[str]:
        return [name for name in self.folder.names() if re.fullmatch(r"v\d{8}", name)]

    def _marker(self) -> dict[str, Any] | None:
        for part in reversed(self._all_parts()):
            if self.folder.exists(f"{part}/{MARKER_FILE}"):
                return json.loads(self.folder.read(f"{part}/{MARKER_FILE}"))
        return None

    def _required_marker(self) -> dict[str, Any]:
        marker = self._marker()
        if marker is None:
            raise FileNotFoundError(f"no complete table at {self.folder.path}")
        return marker

    def _scan(self, marker: dict[str, Any], parts: list[str]) -> DataFrame:
        paths = [f"{self.folder.path}/{part}" for part in parts]
        return self.spark.read.schema(StructType.fromJson(marker["schema"])).parquet(
            *paths
        )

    def _combine(self, marker: dict[str, Any], parts: list[str]) -> DataFrame:
        return self._scan(marker, parts)

    def _save(self, df: DataFrame, path: str, options: dict[str, Any]) -> None:
        df.write.options(**options).parquet(path)

    def _commit(
        self,
        df: DataFrame,
        retained_parts: dict[str, int],
        level: int,
        notes: dict | None,
        attachments: dict | None = None,
    ) -> dict[str, Any]:
        part = (
            f"v{max((int(name[1:]) for name in self._all_parts()), default=0) + 1:08d}"
        )
        # Disable dictionary encoding for vector columns, where it would double the write time.
        vector_columns = [
            name
            for name, dtype in df.dtypes
            if dtype in ("array<float>", "array<double>")
        ]
        options = {
            f"parquet.enable.dictionary#{name}.list.element": "false"
            for name in vector_columns
        }
        if self.sorted_by:
            df, options["parquet.page.row.count.limit"] = (
                df.sortWithinPartitions(self.sorted_by),
                ROWS_PER_SORTED_PAGE,
            )
        self._save(df, f"{self.folder.path}/{part}", options)
        for name, value in (attachments or {}).items():
            self.folder.publish(
                f"{part}/_{name}.json", json.dumps(value, indent=1).encode()
            )
        marker = {
            "parts": {**retained_parts, part: level},
            "notes": notes or {},
            "schema": df.schema.jsonValue(),
        }
        self.folder.publish(f"{part}/{MARKER_FILE}", json.dumps(marker).encode())
        return marker


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, where an update writes only the changed rows.

    Each upsert is stored as a new part, whose rows supersede older rows with the same key.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str]):
        super().__init__(spark, path, sorted_by=keys[0])
        self.keys = keys

    def upsert(self, changes: DataFrame, notes: dict[str, Any] | None = None) -> None:
        """Insert or replace the given rows, which must be unique by key."""
        self.append(changes, notes)

    def lookup(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the current rows matching ``lookup_keys``, which has the first key column and optionally the others."""
        marker = self._required_marker()
        return self._combine(marker, list(marker["parts"]), lookup_keys)

    def newer_rows(self, rows: DataFrame, version: list[str]) -> DataFrame:
        """Return the latest row per key by ``version``, unless the table already has the same or a newer version.

        Passing the result to ``upsert`` makes the table's contents independent of batch boundaries, arrival order
        and duplicates.
        """
        latest_df = get_latest_rows(rows, self.keys, version)
        marker = self._marker()
        if marker is None:
            return latest_df
        # Superseded rows are older than their replacements, so this comparison does not need to deduplicate the parts.
        version_sql = f"struct({', '.join(version)})"
        stored_df = prefilter_by_key_ranges(
            self._scan(marker, list(marker["parts"])), rows, self.sorted_by
        ).selectExpr(
            *[f"{key} AS _stored_{key}" for key in self.keys],
            f"{version_sql} AS _stored_version",
        )
        is_stale = " AND ".join(
            [
                *[f"{key} = _stored_{key}" for key in self.keys],
                f"{version_sql} <= _stored_version",
            ]
        )
        return latest_df.join(stored_df, F.expr(is_stale), "left_anti")

    def check_keys(self) -> None:
        """Raise if a key is null or is duplicated within a part, which would make its latest row ambiguous."""
        marker = self._required_marker()
        require_unique_key(
            self._numbered(marker, list(marker["parts"])), [*self.keys, "_part"]
        )

    def _numbered(self, marker: dict[str, Any], parts: list[str]) -> DataFrame:
        part_dfs = [
            self._scan(marker, [part]).selectExpr("*", f"{int(part[1:])} AS _part")
            for part in parts
        ]
        return reduce(DataFrame.unionByName, part_dfs)

    def _combine(
        self,
        marker: dict[str, Any],
        parts: list[str],
        lookup_keys: DataFrame | None = None,
    ) -> DataFrame:
        rows = self._numbered(marker, parts)
        if lookup_keys is not None:
            rows = prefilter_by_key_ranges(rows, lookup_keys, self.sorted_by)
            rows = rows.join(lookup_keys, lookup_keys.columns, "left_semi").select(
                *rows.columns
            )
        return (
            get_latest_rows(rows, self.keys, ["_part"]) if len(parts) > 1 else rows
        ).drop("_part")
