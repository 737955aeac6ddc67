"""Corpus-wide inverted index and cost-based probe selection for the partition filter (see ``segments``)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.llm.collisions import find_key_collisions
from matinee.llm.corpus import iter_text_slices
from matinee.llm.segments import (
    SizeBands,
    SegmentedSets,
    allocate_probe_budget,
    build_shingle_sets,
)
from matinee.llm.spans import Spans, list_sums, lengths_to_offsets, run_starts
from matinee.llm.workspace import Workspace
from matinee.runtime.arrays import flatten, group_positions, map_batches
from matinee.runtime.blocks import (
    BLOCK_SCHEMA,
    Batches,
    map_blocks,
    serialize_blocks,
    unpack,
)
from matinee.runtime.tasks import shard_bytes, task_count

SHINGLES_PER_SLICE = 300_000
WORKING_BYTES_PER_SHINGLE = 64
MULTIPLE_OWNERS = -1
# Signature of a set's subset in a segment (``whole``) or of a one-deletion neighbour.
# Sets are indexed only in their ``home`` band.
ENTRY_SCHEMA = "key bigint, node bigint, size int, band smallint, home boolean, whole boolean, segment int"
POSTING_SCHEMA = "list bigint, node bigint, is_probe boolean, centrality float"


def find_candidate_sets(
    texts: DataFrame, n_shingles: int, width: int, bands: SizeBands
) -> DataFrame:
    """Return the ``digest`` of each shingle set that may have a match, and the ``bands`` to search for it.

    A set differs from all others in every segment where its subset is unique. Most sets have more unique segments
    than the threshold allows, so they skip probing and are excluded from the index.
    """

    def emit_signatures(batch: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
        for batch_slice in iter_text_slices(batch):
            sets = build_shingle_sets(batch_slice["text"], width)
            set_ids, band_ids = bands.visits(sets.lengths)
            segmented = SegmentedSets(sets[set_ids], band_ids, bands)
            is_nonempty = segmented.is_filled()
            min_matches = list_sums(is_nonempty, segmented.offsets) - bands.tolerance(
                sets.lengths[set_ids], band_ids
            )
            keys, rows, _ = (column[is_nonempty] for column in segmented.subsets())
            # If a set could match on empty segments alone, emit its records twice to force a key collision.
            force_collision = min_matches[rows] <= 0
            keys = np.append(keys, keys[force_collision])
            rows = np.append(rows, rows[force_collision])
            yield [
                keys,
                compute_set_digests(sets)[set_ids][rows],
                band_ids[rows],
                min_matches[rows],
            ]

    estimated_rows = 2 * n_shingles * bands.n_segments[-1] / bands.tops[-1]
    collisions = find_key_collisions(
        texts,
        emit_signatures,
        "key bigint, digest bigint, band smallint, needed int",
        estimated_rows,
    )
    candidates = (
        collisions.groupBy("digest", "band", "needed").count().filter("count >= needed")
    )
    return candidates.groupBy("digest").agg(F.collect_set("band").alias("bands"))


def build_postings(
    sets: DataFrame, n_shingles: int, bands: SizeBands, workspace: Workspace
) -> DataFrame:
    """Return the posting lists that each set (``node``, ``shingles``, ``bands``) is indexed in or probes.

    For any two similar sets, the larger probes a list containing the smaller; equal-sized sets probe each other.
    ``centrality`` increases with the lengths of a set's lists, so it is highest for the original in a cluster of
    near-duplicates.
    """
    emit_entries = partial(_iter_index_entries, bands=bands)
    sets = sets.select("node", "shingles", "bands")
    entries = workspace.table(
        find_key_collisions(
            sets, emit_entries, ENTRY_SCHEMA, 2 * n_shingles, any_of="whole"
        )
    )
    list_lengths = entries.groupBy("key").agg(
        F.expr("count_if(home AND whole) AS n_whole"),
        F.expr("count_if(home AND NOT whole) AS n_shortened"),
        F.expr("bool_or(whole) AND count(*) > 1 AS can_match"),
    )
    entry_costs = entries.join(
        list_lengths.filter("can_match").hint("rebalance"), "key"
    )
    entry = F.struct("key", "segment", "whole", "n_whole", "n_shortened")
    grouped_entries = (
        entry_costs.repartition("node")
        .groupBy("node", "size", "band", "home")
        .agg(F.collect_list(entry).alias("all"))
    )
    return workspace.table(
        map_batches(
            grouped_entries, partial(_choose_probes, bands=bands), POSTING_SCHEMA
        )
    )


def count_unshared_shingles(sets: DataFrame, n_shingles: int) -> DataFrame:
    """Count the ``shingles`` unique to each ``node`` as ``n_unshared``, omitting nodes that have none.

    Shingles are deduplicated within each slice and then shuffled in packed blocks.
    """
    spark = sets.sparkSession
    n_blocks = task_count(
        spark, n_shingles * WORKING_BYTES_PER_SHINGLE, shard_bytes(spark)
    )

    def partition_shingles(batch: pa.RecordBatch) -> Batches:
        for batch_slice in iter_text_slices(batch, "shingles"):
            rows, shingles = flatten(batch_slice["shingles"])
            shingles, owners = _find_shingle_owners(
                shingles.to_numpy(), batch_slice["node"].to_numpy()[rows]
            )
            blocks = enumerate(group_positions(shingles % n_blocks, n_blocks))
            yield serialize_blocks(
                (block, (shingles[idx], owners[idx]))
                for block, idx in blocks
                if len(idx)
            )

    def count_by_owner(_: int, batches: Batches) -> Batches:
        _, owners = _find_shingle_owners(
            *map(
                np.concatenate,
                zip(*(part for batch in batches for part in unpack(batch))),
            )
        )
        yield pa.record_batch(
            [*np.unique(owners[owners != MULTIPLE_OWNERS], return_counts=True)],
            names=["node", "n"],
        )

    shingle_blocks = map_batches(
        sets.select("node", "shingles"), partition_shingles, BLOCK_SCHEMA
    )
    partial_counts = map_blocks(
        shingle_blocks, n_blocks, count_by_owner, "node bigint, n bigint"
    )
    return partial_counts.groupBy("node").agg(F.sum("n").alias("n_unshared"))


def compute_set_digests(sets: Spans) -> np.ndarray:
    return list_sums(sets.data, sets.offsets)


def shingle_sets_from_arrow(column: pa.Array) -> Spans:
    """Convert an Arrow column of shingle arrays to the format returned by ``build_shingle_sets``."""
    return Spans.between(
        column.flatten().to_numpy().view(np.uint64),
        lengths_to_offsets(column.value_lengths().to_numpy()),
    )


def _find_shingle_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles and the node that owns each, or ``MULTIPLE_OWNERS`` if it is shared."""
    distinct, first_idx, counts = np.unique(
        shingles, return_index=True, return_counts=True
    )
    return distinct, np.where(counts == 1, owners[first_idx], MULTIPLE_OWNERS)


def _iter_index_entries(
    batch: pa.RecordBatch, bands: SizeBands
) -> Iterator[list[np.ndarray]]:
    rows, band_ids = flatten(batch["bands"])
    band_ids = band_ids.to_numpy().astype(np.int64)
    sets = shingle_sets_from_arrow(batch["shingles"])[rows]
    nodes = batch["node"].to_numpy()[rows]
    is_home_band = bands.home(sets.lengths) == band_ids
    for slice_idx in np.split(
        np.arange(len(rows)), run_starts(sets.offsets[:-1] // SHINGLES_PER_SLICE)[1:]
    ):
        segmented = SegmentedSets(sets[slice_idx], band_ids[slice_idx], bands)
        for is_whole, (keys, set_ids, segments) in (
            (True, segmented.subsets()),
            (False, segmented.deletions()),
        ):
            set_columns = [
                column[slice_idx[set_ids]]
                for column in (nodes, sets.lengths, band_ids, is_home_band)
            ]
            yield [keys, *set_columns, np.full(len(keys), is_whole), segments]


def _choose_probes(batch: pa.RecordBatch, bands: SizeBands) -> Iterator[pa.RecordBatch]:
    nodes, sizes, band_ids, is_home_band = (
        np.asarray(column).astype(np.int64) for column in batch.columns[:4]
    )
    rows, entries = flatten(batch["all"])
    keys, segments, is_whole, n_whole, n_shortened = map(np.asarray, entries.flatten())
    n_others = n_whole - (is_home_band[rows] & is_whole)

    segment_keys, inverse = np.unique(rows << 32 | segments, return_inverse=True)
    first_costs = np.bincount(inverse, n_others * is_whole)
    second_costs = np.bincount(inverse, np.where(is_whole, n_shortened, n_others))
    # Segments without entries match nothing, so both of their probe units have zero cost.
    free_units = 2 * (bands.n_segments[band_ids] - np.bincount(segment_keys >> 32))
    allocated = allocate_probe_budget(
        segment_keys >> 32,
        first_costs,
        second_costs,
        bands.units(sizes, band_ids) - free_units,
    )[inverse]

    centrality = (
        np.bincount(rows, np.log1p(n_others) * is_whole) / bands.n_segments[band_ids]
    ).astype(np.float32)
    # Each subset has two posting lists: sets with exactly that subset (key) and sets with one extra shingle (~key).
    for list_keys, mask, is_probe in (
        (np.where(is_whole, keys, ~keys), is_home_band[rows] > 0, False),
        (keys, (allocated >= 2 - is_whole) & (n_others > 0), True),
        (~keys, (allocated == 2) & is_whole & (n_shortened > 0), True),
    ):
        columns = [
            list_keys[mask],
            nodes[rows[mask]],
            np.full(mask.sum(), is_probe),
            centrality[rows[mask]],
        ]
        yield pa.record_batch(columns, names=["list", "node", "is_probe", "centrality"])
