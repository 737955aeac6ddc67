import csv
import io
import random
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matinee.operators import key_ranges, ordering
from matinee.plans import ingest
from matinee.runtime.arrays import create_small_dataframe
from matinee.sources import stored
from matinee.sources.csv_feeds import FEED_SCHEMAS, validate_files, validate_records
from matinee.sources.csv_lines import read_files
from matinee.sources.stored import KeyedTable, StoredTable
from matinee.sources.tables import SourceTables
from tests import made_up
from tests.made_up import EDGE_CASE_RECORDS

LOG_SCHEMA = "id int, at int, x string"


def inject_failure(df):
    return df.filter("assert_true(id < 0, 'stopped on purpose') IS NULL")


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, tmp_path / "table")
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.write(spark.range(3), {"version": 1})
    with pytest.raises(Exception, match="stopped on purpose"):
        table.write(inject_failure(spark.range(5)), {"version": 2})
    assert (table.read().count(), table.notes()) == (3, {"version": 1})
    assert table.write(spark.range(4)).count() == table.read().count() == 4
    assert [Path(path).name for path in table.unused_paths()] == [
        "v00000001",
        "v00000002",
    ]


def test_compaction_preserves_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "PARTS_PER_MERGE", 2)
    log_table = StoredTable(spark, tmp_path / "log")
    keyed_table = KeyedTable(spark, tmp_path / "current", ["id"])
    for version in range(7):
        batch_df = create_small_dataframe(
            spark,
            [(version % 3, version, None), (10 + version, version, "new")],
            LOG_SCHEMA,
        )
        log_table.append(batch_df)
        keyed_table.upsert(batch_df, {"at": version})
    assert log_table.read().count() == 14
    assert len({Path(file).parent for file in log_table.read().inputFiles()}) == 3
    assert dict(keyed_table.read().select("id", "at").collect()) == {
        0: 6,
        1: 4,
        2: 5,
        **{10 + version: version for version in range(7)},
    }
    assert keyed_table.lookup(
        create_small_dataframe(spark, [(1,), (99,)], "id int")
    ).collect() == [(1, 4, None)]
    assert keyed_table.notes() == {"at": 6}
    keyed_table.check_keys()


def test_check_keys_detects_duplicates(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"])
    for rows in ([(1, 1, "a")], [(1, 2, "b"), (1, 3, "c")]):
        table.upsert(create_small_dataframe(spark, rows, LOG_SCHEMA))
    with pytest.raises(ValueError, match="null or repeated"):
        table.check_keys()


@pytest.mark.parametrize("job", [ingest.ratings_upsert, ingest.metadata_upsert])
def test_upsert_applies_distinct_batches_of_equal_size_and_is_idempotent(
    spark, tmp_path, job
):
    results = []
    for ids in (range(20), range(20, 40), range(20, 40)):
        tables = {
            "ratings": [made_up.make_rating(n, 1, 3.0) for n in ids],
            "movie_meta": list(map(made_up.film, ids)),
        }
        results.append(
            sorted(
                job(
                    spark,
                    made_up.write_tables(tmp_path, **tables),
                    tmp_path / "out",
                    (),
                ).collect()
            )
        )
    assert list(map(len, results)) == [20, 40, 40] and results[1] == results[2]


def count_scanned_rows(df) -> int:
    """Execute the query and return the Parquet scan's output row count. The plan must have no exchanges."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_small_batch_prunes_scan_of_large_table(
    spark, tmp_path, set_shard_bytes, monkeypatch
):
    set_shard_bytes(1000)
    monkeypatch.setattr(key_ranges, "MAX_RANGES", 3)
    table = KeyedTable(spark, tmp_path, ["id"])
    table.upsert(
        spark.range(0, 300_000, 1, 2).selectExpr(
            "int(id * 7919 % 300000) AS id", "5 AS at", "'old' AS x"
        )
    )
    batch_df = create_small_dataframe(
        spark,
        [(-1, 1, "new"), (17, 6, "newer"), (150_000, 4, "late"), (299_999, 5, "same")],
        LOG_SCHEMA,
    )
    assert (
        count_scanned_rows(table.read_near(batch_df)) < 15_000
        and count_scanned_rows(table.read()) == 300_000
    )
    assert sorted(row.id for row in table.lookup(batch_df.select("id")).collect()) == [
        17,
        150_000,
        299_999,
    ]
    assert sorted(row.x for row in table.newer_rows(batch_df, ["at"]).collect()) == [
        "new",
        "newer",
    ]
    assert table.read_near(batch_df.limit(0)).isEmpty()


def test_ratings_export_is_idempotent(spark, odd_dir, tmp_path):
    counts = [
        ingest.ratings_export(spark, odd_dir, tmp_path / "new" / "folder").count()
        for _ in range(2)
    ]
    assert counts == [SourceTables(spark, odd_dir)["ratings"].count()] * 2


def test_numeric_downcast_preserves_rows(spark, odd_dir, tmp_path):
    column_types = (
        ingest.numeric_downcast(spark, odd_dir, tmp_path)
        .filter("table_name = 'movie_meta'")
        .collect()
    )
    downcast_df = StoredTable(spark, tmp_path / "narrow_movie_meta").read()
    source_df = SourceTables(spark, odd_dir)["movie_meta"]
    assert {(row.column_name, row.stored_type) for row in column_types} <= set(
        downcast_df.dtypes
    )
    assert downcast_df.count() == source_df.count()
    assert (
        source_df.drop("vote_average", "popularity")
        .exceptAll(downcast_df.drop("vote_average", "popularity"))
        .isEmpty()
    )


def test_enriched_ratings_are_stored_in_order(spark, odd_dir):
    files = sorted(ingest.enriched_ratings_table(spark, odd_dir).inputFiles())
    pairs = [
        row
        for file in files
        for row in spark.read.parquet(file).select("user_id", "movie_id").collect()
    ]
    assert pairs and pairs == sorted(pairs)


def test_rejected_records_are_quarantined_with_a_reason(spark, odd_dir, tmp_path):
    accepted = ingest.ratings_csv_ingest(spark, odd_dir, tmp_path).collect()
    reasons = dict(StoredTable(spark, tmp_path / "rejected_ratings").read().collect())
    assert len(accepted) + len(reasons) + 2 == sum(
        feed == "ratings" for feed, _ in EDGE_CASE_RECORDS
    )
    assert (7, 2**63 - 1, 5.0, datetime(2024, 3, 31, 2, 30)) in accepted
    assert reasons["1,2,3"] == "field_count"
    assert reasons['1,2,"3,2024-01-01 00:00:00'] == "unsound_quoting"
    assert reasons["1,2,0.4,2024-01-01 00:00:00"] == "rating_out_of_range"
    assert reasons["9223372036854775808,2,3,2024-01-01 00:00:00"] == "invalid_user_id"


@settings(max_examples=8)
@given(
    st.lists(
        st.text(' ,"\\\r\n\t#\x00\ufeffé🎬a', min_size=1), min_size=60, max_size=60
    ),
    st.booleans(),
)
def test_titles_round_trip_through_csv_quoting(spark, titles, quote_all):
    def to_csv_record(movie_id: int, title: str) -> str:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
        ).writerow([movie_id, title, title])
        return buffer.getvalue().removesuffix("\r\n")

    records_df = create_small_dataframe(
        spark,
        [(to_csv_record(*movie),) for movie in enumerate(titles)],
        "csv_text string",
    )
    parsed_rows = (
        validate_records(records_df, "movies")
        .select("movie_id", "title", "genres", "reason")
        .collect()
    )
    assert parsed_rows == [
        (movie_id, title, [title], None) for movie_id, title in enumerate(titles)
    ]


@pytest.mark.parametrize("feed", FEED_SCHEMAS)
def test_file_validation_matches_record_validation(spark, tmp_path, feed):
    # Synthetic records with malformed quoting and embedded line breaks, covering every feed schema.
    records = [
        text
        for record_feed, text in EDGE_CASE_RECORDS
        if record_feed == feed and not text.endswith("\n")
    ] + [
        '1,"Bad"quote,Drama',
        '5,Open,"Drama',
        "6,7,8",
        '1,2,"a\n7,8,b",2009-04-24 18:19:40',
        '2,"Two\r\n\nlines, ""quoted""",Drama',
        '3,"Ends in a comma,\n,",Drama',
        '4,"4",4,"2009-04-24 18:19:40"',
        '9,"never closed',
    ]
    header = ",".join(field.heading for field in FEED_SCHEMAS[feed])
    (tmp_path / "feed.csv").write_text("\r\n".join([header, *records]), newline="")
    expected = validate_records(
        create_small_dataframe(spark, zip(records), "csv_text string"), feed
    ).collect()
    assert sorted(
        map(repr, validate_files(spark, str(tmp_path), feed).collect())
    ) == sorted(map(repr, expected))
    assert {"unsound_quoting", None} <= {row.reason for row in expected}


def test_multiline_csv_file_is_read_across_multiple_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ordering, "MAX_UNSPLIT_GROUP", 100)
    session = spark.newSession()
    rng = random.Random(0)
    records = []
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    for record_id in range(2000):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(
            [
                *[
                    "".join(rng.choices(',"\n\ré', k=rng.randrange(6)))
                    for _ in range(3)
                ],
                record_id,
            ]
        )
        records.append(buffer.getvalue().removesuffix("\r\n"))
    (tmp_path / "feed.csv").write_text("\n".join(["header", *records]), newline="")
    records_df, headers, _ = read_files(session, str(tmp_path))
    assert session.read.text(str(tmp_path)).rdd.getNumPartitions() > 5
    assert headers == ["header"] and sorted(
        text for _, text in records_df.collect()
    ) == sorted(["header", *records])
