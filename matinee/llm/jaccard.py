"""Near-duplicate detection using the connected components of an exact Jaccard similarity join on word shingles."""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.llm.components import connected_components
from matinee.llm.corpus import (
    DOC_KEY,
    annotate,
    join_annotations,
    key_columns,
    repartition_small_table,
    iter_text_slices,
)
from matinee.llm.segment_index import (
    find_candidate_sets,
    build_postings,
    compute_set_digests,
    shingle_sets_from_arrow,
    count_unshared_shingles,
)
from matinee.llm.segments import (
    SKETCH_WORDS,
    SizeBands,
    build_parity_sketches,
    build_shingle_sets,
)
from matinee.llm.spans import list_sums, lengths_to_offsets
from matinee.llm.workspace import Workspace
from matinee.runtime.arrays import from_matrix
from matinee.runtime.blocks import Batches

# The sum and minimum of a set's shingle hashes. Documents that match on both are treated as having the same set.
SHINGLE_SET_KEY = ["digest", "least"]
NODE_SCHEMA = (
    "digest bigint, least bigint, bands array<smallint>, node bigint, size bigint, shingles array<bigint>, "
    "sketch array<bigint>"
)
# Node IDs increase by max(set size, NODE_STEP), which limits the number of both sets and shingles in an ID range.
NODE_STEP = 1 << 10
TILE_BITS = 17
WAVE_GROWTH = 64
SMALL_COMPONENT_COUNT = 16
STRIPE_ENTRIES = 1024


def find_near_duplicate_groups(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Two documents share an edge if the Jaccard similarity of their ``width``-word shingle sets is at least
    ``threshold``. Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``width`` words is a
    single shingle, and a text with no words matches nothing. Shingles are compared by their 64-bit hashes.

    Returns ``DOC_KEY``, ``doc_id``, ``n_shingles``, ``component_id`` (the ID of the group's first document; null only
    if no document in the group has an ID) and ``is_first``.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    bands = SizeBands(Fraction(threshold).limit_denominator(10_000))
    texts = docs.select("doc_id", "text")
    with Workspace() as workspace:
        keyed_docs = repartition_small_table(texts).select(
            *key_columns(), "doc_id", "text"
        )
        summaries = annotate(
            keyed_docs,
            partial(_summarize_shingle_sets, width=width),
            "n_shingles bigint, digest bigint, least bigint",
        )
        doc_summaries, corpus_stats = workspace.measured(
            summaries, shingles="coalesce(sum(n_shingles), 0)"
        )

        candidate_sets = find_candidate_sets(
            repartition_small_table(docs.select("text")),
            corpus_stats["shingles"],
            width,
            bands,
        )
        representatives = (
            doc_summaries.groupBy(*SHINGLE_SET_KEY)
            .agg(F.min(F.struct(*DOC_KEY)).alias("first"))
            .join(candidate_sets, "digest")
        )
        representatives = join_annotations(
            texts,
            workspace.table(
                representatives.select("first.*", *SHINGLE_SET_KEY, "bands")
            ),
            "inner",
            distinct=True,
        )
        # Near duplicates usually share their minimum shingle hash, so sorting by it gives them nearby node IDs.
        sorted_docs = (
            representatives.select(*SHINGLE_SET_KEY, "bands", "text")
            .hint("rebalance", "least")
            .sortWithinPartitions("least")
        )
        nodes, node_stats = workspace.measured(
            sorted_docs.mapInArrow(partial(_assign_node_ids, width=width), NODE_SCHEMA),
            shingles="coalesce(sum(size * size(bands)), 0)",
        )

        components = _find_components(
            build_postings(nodes, node_stats["shingles"], bands, workspace),
            nodes,
            bands,
            workspace,
        )
        return workspace.result(
            _assign_group_ids(
                doc_summaries,
                _with_component_labels(
                    nodes.select("node", *SHINGLE_SET_KEY), components
                ),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Return one row per group from ``find_near_duplicate_groups``: its first document, with all columns."""
    first_docs = find_near_duplicate_groups(docs, threshold, width).filter("is_first")
    return join_annotations(
        docs, first_docs.select(*DOC_KEY).distinct(), "left_semi", distinct=True
    )


def _find_components(
    postings: DataFrame, nodes: DataFrame, bands: SizeBands, workspace: Workspace
) -> DataFrame:
    """Find connected components, skipping comparisons between sets that are already connected.

    Each set is first compared only with the most central set on the posting lists it probes, which connects a group
    of near duplicates in linear time. A list's remaining sets are compared in rounds of increasing size for as long
    as the list spans multiple components.
    """
    pivots = (
        postings.filter("NOT is_probe")
        .groupBy("list")
        .agg(
            F.max_by("node", "centrality").alias("pivot"),
            F.max("centrality").alias("appeal"),
        )
    )
    pivot_candidates = (
        postings.filter("is_probe")
        .join(pivots.hint("rebalance"), "list")
        .filter("node != pivot")
    )
    pairs = pivot_candidates.groupBy("node").agg(
        F.max_by("pivot", "appeal").alias("pivot")
    )
    components = connected_components(_verified(pairs, nodes, bands), workspace)
    sample_size, dissimilar_sets = WAVE_GROWTH, None
    while True:
        round_postings, round_stats = workspace.measured(
            _select_next_round_postings(postings, nodes, components, sample_size),
            waiting="count_if(NOT is_probe AND NOT is_due)",
            long="count_if(is_long)",
        )
        if round_stats["long"] and dissimilar_sets is None:
            dissimilar_sets = _find_dissimilar_sets(
                round_postings, nodes, bands, workspace
            )
        if round_stats["rows"]:
            edges = _verified(
                _generate_candidates(round_postings, dissimilar_sets, bands),
                nodes,
                bands,
            )
            components = connected_components(components.union(edges), workspace)
        if not round_stats["waiting"]:
            return components
        postings = round_postings.filter("NOT is_due").select(*postings.columns)
        sample_size = sample_size * WAVE_GROWTH


def _with_component_labels(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _select_next_round_postings(
    postings: DataFrame, nodes: DataFrame, components: DataFrame, sample_size: int
) -> DataFrame:
    """Return postings of lists that may still merge components, with about ``sample_size`` sets per list ``is_due``."""
    labelled = _with_component_labels(postings, components)
    list_stats = labelled.groupBy("list").agg(
        F.expr("count_if(NOT is_probe) AS n_sets"),
        F.expr("bool_or(is_probe) AND min(component) != max(component) AS is_open"),
        F.max_by("component", "centrality").alias("main"),
        # Lower bound on the number of distinct components, from hashing them into 64 buckets.
        F.expr(
            "bit_count(bit_or(shiftleft(1L, int(pmod(xxhash64(component), 64))))) AS n_parts"
        ),
    )
    active_postings = labelled.join(
        list_stats.filter("is_open AND n_sets > 0").hint("rebalance"), "list"
    )
    return active_postings.join(
        nodes.select("node", "size", "sketch"), "node"
    ).selectExpr(
        *postings.columns,
        "size",
        "sketch",
        "component",
        "component = main AS in_main",
        f"n_sets > {WAVE_GROWTH} AND n_parts > {SMALL_COMPONENT_COUNT} AS is_long",
        f"NOT is_probe AND pmod(xxhash64(node, {sample_size}), 1048576) / 1048576 < {sample_size} / n_sets AS is_due",
        f"ceil(least(n_sets, {sample_size}) / {STRIPE_ENTRIES}) AS n_stripes",
    )


def _find_dissimilar_sets(
    postings: DataFrame, nodes: DataFrame, bands: SizeBands, workspace: Workspace
) -> DataFrame:
    """Find sets on long posting lists that cannot match each other, such as texts generated from one template.

    The symmetric difference of two matching sets is at most a fixed fraction of their combined size. One
    representative per component is checked, and is flagged ``is_apart`` if the shingles found in no other
    representative already exceed that fraction of its own size.
    """
    representatives = (
        postings.filter("is_long AND node = component")
        .select("node", "size")
        .distinct()
    )
    representatives, stats = workspace.measured(
        representatives, shingles="coalesce(sum(size), 0)"
    )
    unshared_counts = count_unshared_shingles(
        nodes.join(representatives, "node", "left_semi"), stats["shingles"]
    ).join(representatives, "node")
    exceeds_limit = (
        f"n_unshared * {bands.below + bands.above} > size * {bands.below - bands.above}"
    )
    return workspace.table(
        unshared_counts.filter(exceeds_limit).selectExpr("node", "true AS is_apart")
    )


def _generate_candidates(
    postings: DataFrame, dissimilar_sets: DataFrame | None, bands: SizeBands
) -> DataFrame:
    """Pair probes with this round's sets from other components, pruning by set size and sketch.

    A pair is skipped if both sets are in the list's main component or both are in ``dissimilar_sets``. Long posting
    lists are salted into stripes to bound the work per probe row.
    """
    postings = (
        postings.withColumn("is_apart", F.lit(False))
        if dissimilar_sets is None
        else postings.join(dissimilar_sets, "node", "left")
    )
    postings = postings.withColumn(
        "is_apart", F.expr("is_long AND coalesce(is_apart, false)")
    )
    sets = postings.filter("is_due").withColumn(
        "stripe", F.expr("pmod(xxhash64(node), n_stripes)")
    )
    sets = sets.withColumn(
        "for_main", F.expr("explode(if(in_main, array(false), array(false, true)))")
    )
    for_apart_expr = (
        "explode(if(is_long AND NOT is_apart, array(false, true), array(false)))"
    )
    sets = sets.withColumn("for_apart", F.expr(for_apart_expr))
    probes = postings.filter("is_probe").withColumn(
        "stripe", F.expr("explode(sequence(0, n_stripes - 1))")
    )
    probes = probes.withColumnsRenamed({"in_main": "for_main", "is_apart": "for_apart"})
    hamming_distance = " + ".join(
        f"bit_count(p.sketch[{i}] ^ s.sketch[{i}])" for i in range(SKETCH_WORDS)
    )
    return (
        probes.alias("p")
        .join(sets.alias("s"), ["list", "stripe", "for_main", "for_apart"])
        .filter(
            "p.component != s.component AND (s.size < p.size OR s.size = p.size AND s.node < p.node)"
        )
        .filter(f"s.size * {bands.below} >= p.size * {bands.above}")
        .filter(
            f"({hamming_distance}) * {bands.below + bands.above} <= (p.size + s.size) * {bands.below - bands.above}"
        )
        .selectExpr("p.node AS probing", "s.node AS found")
    )


def _verified(pairs: DataFrame, nodes: DataFrame, bands: SizeBands) -> DataFrame:
    """Return the pairs that meet the Jaccard threshold.

    Pairs are grouped into tiles by node ID range, so each shingle set is shuffled once per tile.
    """
    ordered_pairs = pairs.select(
        F.least(*pairs.columns).alias("a"), F.greatest(*pairs.columns).alias("b")
    )
    endpoints = (
        ordered_pairs.filter("a != b")
        .distinct()
        .selectExpr(
            f"shiftright(a, {TILE_BITS}) AS tile_a",
            f"shiftright(b, {TILE_BITS}) AS tile_b",
            "stack(2, a, b, b, NULL) AS (node, partner)",
        )
    )
    adjacency_lists = endpoints.groupBy("tile_a", "tile_b", "node").agg(
        F.collect_list("partner").alias("partners")
    )
    tiles = adjacency_lists.join(nodes.select("node", "shingles"), "node").groupBy(
        "tile_a", "tile_b"
    )
    return tiles.applyInArrow(
        lambda tile: _verify_tile(tile, bands), "node bigint, partner bigint"
    )


def _verify_tile(tile: pa.Table, bands: SizeBands) -> pa.Table:
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    sets = shingle_sets_from_arrow(tile["shingles"].combine_chunks())
    matches_by_node = []
    for row, partners in enumerate(tile["partners"].to_numpy()):
        if len(partners):
            shingles = sets.data[sets.starts[row] : sets.ends[row]]
            partner_sets = sets[np.searchsorted(nodes, partners)]
            partner_shingles = partner_sets.joined()
            intersection_sizes = list_sums(
                shingles.take(np.searchsorted(shingles, partner_shingles), mode="clip")
                == partner_shingles,
                partner_sets.offsets,
            )
            is_match = (
                intersection_sizes * bands.below
                >= (len(shingles) + partner_sets.lengths - intersection_sizes)
                * bands.above
            )
            partners = partners[is_match]
        matches_by_node.append(partners)
    return pa.table(
        {
            "node": np.repeat(nodes, [len(matches) for matches in matches_by_node]),
            "partner": np.concatenate(matches_by_node),
        }
    )


def _assign_group_ids(doc_summaries: DataFrame, labelled_sets: DataFrame) -> DataFrame:
    group_key = F.expr(
        "CASE WHEN n_shingles = 0 THEN array(0L, doc, version) "
        "WHEN component IS NULL THEN array(digest, least) ELSE array(component) END"
    )
    grouped = doc_summaries.join(labelled_sets, SHINGLE_SET_KEY, "left").withColumn(
        "group", group_key
    )
    first_docs = grouped.groupBy("group").agg(
        F.min(F.struct(*DOC_KEY, "doc_id")).alias("first")
    )
    return grouped.join(first_docs.hint("rebalance"), "group").selectExpr(
        *DOC_KEY,
        "doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "doc = first.doc AND version = first.version AS is_first",
    )


def _summarize_shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    sets = build_shingle_sets(column, width)
    min_hashes = np.append(sets.data, np.uint64(0))[
        np.where(sets.lengths > 0, sets.starts, -1)
    ]
    return [sets.lengths, compute_set_digests(sets), min_hashes]


def _assign_node_ids(batches: Batches, width: int) -> Batches:
    next_node_id = TaskContext.get().partitionId() << 40
    for chunk in (chunk for batch in batches for chunk in iter_text_slices(batch)):
        sets = build_shingle_sets(chunk["text"], width)
        node_ids = next_node_id + lengths_to_offsets(
            np.maximum(sets.lengths, NODE_STEP)
        )
        next_node_id = node_ids[-1]
        node_columns = {
            "node": node_ids[:-1],
            "size": sets.lengths,
            "shingles": pa.ListArray.from_arrays(
                sets.offsets.astype(np.int32), sets.data.view(np.int64)
            ),
            "sketch": from_matrix(build_parity_sketches(sets)),
        }
        yield pa.record_batch(
            {name: chunk[name] for name in [*SHINGLE_SET_KEY, "bands"]} | node_columns
        )
