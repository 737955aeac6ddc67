"""Size-limited sampling of labelled rows for classifier training."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.runtime.arrays import create_small_dataframe
from matinee.runtime.tasks import collect_at_most

MAX_STRATA = 1000
OVERDRAW, SPARE_DRAWS = 1.25, 32


def stratified_sample(
    df: DataFrame,
    max_rows: int,
    build_examples: Callable[[DataFrame], DataFrame] = lambda sampled: sampled,
) -> pa.Table:
    """Sample at most ``max_rows`` rows, with an equal quota for each value of the string column ``stratum``.

    Rows are deduplicated on the hash column ``draw`` and the smallest hashes are kept, so neither row order nor
    duplicates affect the sample. A hash threshold limits the rows shuffled and collected to slightly more than the
    quota. Before the shuffle, ``build_examples`` converts them to training examples; each of its input rows has a
    ``weight``, the fraction of the whole sample that it represents.
    """
    counts_df = df.groupBy("stratum").agg(F.count_distinct("draw"))
    counts = collect_at_most(counts_df, min(MAX_STRATA, max_rows), "classes")
    quota = max_rows // max(1, len(counts))
    sampling_rates = [
        (
            stratum,
            (OVERDRAW * quota + SPARE_DRAWS) / n_distinct,
            1 / len(counts) / min(quota, n_distinct),
        )
        for stratum, n_distinct in counts
    ]
    rates_df = F.broadcast(
        create_small_dataframe(
            df.sparkSession,
            sampling_rates,
            "stratum string, share double, weight double",
        )
    )
    joined_df = df.withColumn("draw", F.shiftrightunsigned("draw", 1)).join(
        rates_df, "stratum"
    )
    sampled_df = build_examples(
        joined_df.where(F.col("draw") / 2.0**63 < F.col("share"))
    ).dropDuplicates(["stratum", "draw"])
    sample = (
        sampled_df.drop("share", "weight")
        .toArrow()
        .sort_by([("draw", "ascending"), ("stratum", "ascending")])
    )
    ranks = sample.select(["stratum"]).to_pandas().groupby("stratum").cumcount()
    return sample.filter(ranks.to_numpy() < quota)
