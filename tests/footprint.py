"""Helpers for measuring disk usage, collected result sizes and peak memory in tests."""

import time
import tracemalloc
from contextlib import suppress
from pathlib import Path

import pyarrow as pa

from matinee.runtime.scratch import scratch_path

# Keep references to the memory pools: a pool must outlive every buffer allocated from it.
_memory_pools = []


def shuffle_file_sizes(spark) -> dict[Path, int]:
    sizes = {}
    for local_dir in (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    ):
        for file in Path(local_dir).rglob("shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
    return sizes


def shuffle_bytes_since(spark, baseline: dict[Path, int]) -> int:
    # Wait for Spark's asynchronous shuffle file cleanup.
    time.sleep(1)
    return sum(
        size for file, size in shuffle_file_sizes(spark).items() if file not in baseline
    )


def scratch_file_sizes(spark) -> dict[Path, int]:
    scratch_dir = Path(scratch_path(spark, "unused").removeprefix("file:")).parent
    return {file: file.stat().st_size for file in scratch_dir.rglob("*.parquet")}


def track_collected_sizes(spark, monkeypatch) -> list[int]:
    """Patch ``toArrow`` to append the size in bytes of each collected table to the returned list."""
    dataframe_cls, sizes = type(spark.range(0)), []
    original_to_arrow = dataframe_cls.toArrow

    def to_arrow_spy(df):
        table = original_to_arrow(df)
        sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", to_arrow_spy)
    return sizes


def measure_peak_bytes(func) -> int:
    """Run ``func`` and return the sum of peak traced memory (including NumPy) and peak Arrow memory."""
    original_pool = pa.default_memory_pool()
    _memory_pools.append(pa.proxy_memory_pool(original_pool))
    pa.set_memory_pool(_memory_pools[-1])
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1] + _memory_pools[-1].max_memory()
    finally:
        tracemalloc.stop()
        pa.set_memory_pool(original_pool)
