"""Input digests, stored with an output so that it is never reused for different inputs."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_FILE_VERSION_COLUMNS = ("path", "length", "modificationTime")


def content_digest(df: DataFrame) -> str:
    """Return an order-independent digest of the rows. This scans the data but does not shuffle it."""
    renamed_df = df.toDF(*[f"_{index}" for index in range(len(df.columns))])
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return renamed_df.select(
        _digest(*renamed_df.columns, *map(F.isnull, renamed_df.columns))
    ).first()[0]


def listing_digests(spark: SparkSession, paths: dict[str, str]) -> dict[str, str]:
    """Hash the file paths, sizes and modification times under each named path that exists. No files are opened."""
    listings = {}
    for name, path in paths.items():
        try:
            files = (
                spark.read.format("binaryFile")
                .option("recursiveFileLookup", True)
                .load(path)
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        else:
            listings[name] = files.select(
                F.lit(name).alias("name"), *_FILE_VERSION_COLUMNS
            )
    if not listings:
        return {}
    digests = (
        reduce(DataFrame.union, listings.values())
        .groupBy("name")
        .agg(_digest(*_FILE_VERSION_COLUMNS))
    )
    return dict.fromkeys(listings, "no files") | dict(digests.collect())


def _digest(*columns: str | Column) -> Column:
    hash_sum = F.coalesce(F.sum(F.xxhash64(*columns).cast("decimal(28, 0)")), F.lit(0))
    return F.lower(F.hex(F.xxhash64(F.count("*"), hash_sum)))
