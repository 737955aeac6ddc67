"""Streams that arrive shuffled, in several batches and with stops end where the batch queries do."""

import random

import pytest

from matinee.plans import streams, streams_sql
from matinee.sources.stored import StoredTable
from matinee.sources.tables import SourceTables
from matinee.streaming.runner import run_available_now
from tests import made_up
from tests.comparison import assert_same_rows, run_sql

# Each job with its final result and the table that it writes last in a batch.
JOBS = {
    streams.stream_ratings_ingest: (streams_sql.RATING_EVENTS, "events"),
    streams.stream_monthly_rating_counts: (streams_sql.MONTHLY_COUNTS, "table"),
    streams.stream_user_genre_profiles: (
        streams_sql.CURRENT_PROFILES,
        "current_ratings",
    ),
    streams.stream_user_genre_counts: (streams_sql.WATCHED_GENRE_COUNTS, "watched"),
    streams.stream_user_metadata_stats: (streams_sql.WIDE_METRIC_STATISTICS, "table"),
    streams.stream_embedding_store: (streams_sql.CURRENT_EMBEDDINGS, "embeddings"),
}


def write_stream_batch(
    folder, part: int, streamed: tuple[str, ...] = ("ratings", "tag_events")
) -> str:
    """Add one of three random parts of each ``streamed`` table to the folder. The other tables are there in full."""
    for name, rows in made_up.edge_case_tables().items():
        if name in streamed:
            shuffled = random.Random(0).sample(rows, len(rows))
            made_up.write_rows(
                folder / f"{name}.parquet" / f"{part}.parquet", name, shuffled[part::3]
            )
        elif part == 0:
            made_up.write_rows(folder / f"{name}.parquet", name, rows)
    return str(folder)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_a_stream_survives_stops_before_and_after_its_last_write(
    spark, tmp_path, monkeypatch, set_shard_bytes, job
):
    sql, last_table = JOBS[job]
    streamed = (
        ("movie_meta",)
        if job is streams.stream_embedding_store
        else ("ratings", "tag_events")
    )
    data_dir = write_stream_batch(tmp_path, 0, streamed)
    output_dir = tmp_path / "out"
    append = StoredTable.append
    assert_same_rows(
        job(spark, data_dir, output_dir).toArrow(), run_sql(data_dir, sql), 1e-6
    )

    for part in (1, 2):
        write_stream_batch(tmp_path, part, streamed)
    for is_written in (False, True):

        def stop(table, *arguments, is_written=is_written):
            if is_written or not table.folder.path.endswith(last_table):
                append(table, *arguments)
            if table.folder.path.endswith(last_table):
                raise OSError("stopped on purpose")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(StoredTable, "append", stop)
            job(spark, data_dir, output_dir, files_per_batch=1)

    # The last batch looks up its keys as it would in a large store.
    set_shard_bytes(100)
    assert_same_rows(
        job(spark, data_dir, output_dir, files_per_batch=1).toArrow(),
        run_sql(data_dir, sql),
        1e-6,
    )
    if job is streams.stream_ratings_ingest:
        assert (
            StoredTable(spark, output_dir / "rating_events" / "quarantine")
            .read()
            .count()
            == 6
        )


def test_batches_are_joined_with_adaptive_execution(spark, odd_dir, tmp_path):
    plans = []

    def note_plan(batch, _):
        plans.append(
            batch.groupBy("movie_id")
            .count()
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    run_available_now(
        SourceTables(spark, odd_dir).stream("ratings"), tmp_path, note_plan
    )
    assert plans[0].startswith("AdaptiveSparkPlan")


def test_an_emptied_film_stays_out_and_only_newer_fetches_are_encoded(spark, tmp_path):
    data_dir = made_up.write_tables(tmp_path / "data", **made_up.model_tables())
    arrivals = [
        ([made_up.film(1, 1), made_up.film(2, 1)], [1, 2], [1, 2]),
        ([made_up.film(1, 9, overview=None), made_up.film(2, 1)], [2], [1]),
        ([made_up.film(1, 5), made_up.film(3, 1)], [2, 3], [3]),
    ]
    for number, (films, visible, written) in enumerate(arrivals, 1):
        made_up.write_rows(
            tmp_path / "data" / "movie_meta.parquet" / f"{number}.parquet",
            "movie_meta",
            films,
        )
        store = streams.stream_embedding_store(spark, data_dir, tmp_path)
        part = spark.read.parquet(
            f"{tmp_path}/embedding_store/embeddings/v0000000{number}"
        )
        assert [
            sorted(row.meta_id for row in table.collect()) for table in (store, part)
        ] == [visible, written]
    made_up.write_tables(
        tmp_path / "data", encoder_tokens=made_up.model_tables()["encoder_tokens"][1:]
    )
    with pytest.raises(ValueError, match="another encoder"):
        streams.stream_embedding_store(spark, data_dir, tmp_path)
