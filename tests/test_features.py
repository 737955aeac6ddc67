from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
from matinee.features.inputs import ModelInputs
from matinee.features.store import FeatureSettings, FeatureStore
from matinee.features.table import FeatureTable
from matinee.plans import features, features_sql
from matinee.sources.tables import SourceTables
from matinee.text.encoders import ModelEncoder
from tests import made_up
from tests.comparison import run_sql
from tests.exported_models import HashingEncoder


@pytest.fixture(scope="module")
def store(spark, odd_dir, tmp_path_factory):
    return FeatureStore.prepared(spark, odd_dir, tmp_path_factory.mktemp("store"))


def test_features_join_via_movie_links_and_require_two_ratings_per_user(
    spark, tmp_path
):
    data_dir = made_up.write_tables(
        tmp_path,
        movies=[(1, "One", "Drama"), (2, "Two", "Crime|Drama")],
        movie_links=[(1, 0, 2), (2, 0, 1)],
        movie_meta=[made_up.film(1, runtime=90), made_up.film(2, runtime=110)],
        ratings=[
            made_up.make_rating(7, 1, 3.0),
            made_up.make_rating(7, 2, 5.0),
            made_up.make_rating(8, 1, 1.0),
        ],
        tag_events=[],
        **made_up.model_tables(),
    )
    store = FeatureStore.prepared(spark, data_dir)
    assert dict(store.movies().rows.select("movie_id", "runtime").collect()) == {
        1: 110,
        2: 90,
    }
    (user,) = store.users().wide().collect()
    assert (
        user.user_id,
        user.genre_Drama,
        user.mean_runtime,
        user.avg_rating_genre_Crime,
    ) == (7, 2, 100, 5)
    assert user.std_runtime == pytest.approx(14.142136)
    rating_mass_df = features.user_features_build(
        spark, data_dir, settings=FeatureSettings(genre_rating="mass")
    )
    assert rating_mass_df.first().genre_ratings == [2.5, 4]


def test_incomplete_movies_and_users_can_be_kept(spark, tmp_path):
    incomplete_fields = {
        "runtime": None,
        "release_date": "1999",
        "adult": None,
        "popularity": float("nan"),
    }
    data_dir = made_up.write_tables(
        tmp_path,
        movies=[(movie_id, "Title", "Drama") for movie_id in (1, 2, 3)],
        movie_links=[(movie_id, 0, movie_id) for movie_id in (1, 2, 3)],
        movie_meta=[
            made_up.film(1, runtime=90),
            made_up.film(2, runtime=110),
            made_up.film(3, **incomplete_fields),
        ],
        ratings=[
            made_up.make_rating(7, 1, 3.0),
            made_up.make_rating(7, 2, 5.0),
            made_up.make_rating(8, 3, 1.0),
        ],
        tag_events=[],
        **made_up.model_tables(),
    )
    tables = SourceTables(spark, data_dir)
    store = FeatureStore.prepared(
        spark, data_dir, settings=FeatureSettings(drop_incomplete=False)
    )
    complete, _, imputed = sorted(store.movies().rows.collect())
    assert (
        imputed.runtime,
        imputed.release_year,
        imputed.adult,
        imputed.popularity,
    ) == (100, 2001, 0, 1.5)
    assert (complete.missing_flags, imputed.missing_flags, imputed.cyclical) == (
        [0] * 8,
        [1, 0, 0, 1, 0, 0, 1, 1],
        [0] * 6,
    )
    _, single_rating_user = sorted(store.users().wide().collect())
    assert (
        single_rating_user.user_id,
        single_rating_user.mean_runtime,
        single_rating_user.std_runtime,
    ) == (8, 100, 0)
    vectors = [
        row.features
        for row in ModelInputs.of(store.movies(), store.ratings()).rows.collect()
    ]
    assert len(vectors) == 3 and np.isfinite(vectors).all()

    assert not FeatureSettings.recorded_in(store.lineage(), tables).drop_incomplete
    assert list(store.refresh(tables).values()) == ["built", "built", "skipped"]
    assert (store.movies().rows.count(), store.users().rows.count()) == (2, 1)


def test_stored_tables_preserve_feature_metadata_and_downcast_types(store):
    movies, users = store.movies(), store.users()
    assert len(movies.names) == len(movies.rows.selectExpr(movies.packed()).first()[0])
    assert {
        "genre_Rock 'n' `Roll`",
        "release_year",
        "original_language_count_other",
    } <= set(movies.standardize)
    assert {"adult", "release_day_sin", "title_emb_383"} <= set(movies.names) - set(
        movies.standardize
    )
    assert users.standardize == users.names
    types = dict(movies.rows.dtypes)
    assert [
        types[name] for name in ("adult", "release_year", "budget", "title_emb")
    ] == [
        "tinyint",
        "smallint",
        "bigint",
        "array<float>",
    ]


def test_wide_table_has_one_named_column_per_feature(store):
    movies = store.movies()
    wide_row, packed_row = (
        min(df.collect())
        for df in (movies.wide(), movies.rows.selectExpr("movie_id", movies.packed()))
    )
    assert list(wide_row) == [packed_row[0], *packed_row[1]]
    assert wide_row.overview_emb_383 == packed_row[1][-1]


def test_custom_encoder_sets_text_embedding_dimension(spark, odd_dir):
    settings = FeatureSettings(
        movie_concentration=1.0,
        encoder=ModelEncoder(partial(HashingEncoder, 8), width=8),
    )
    movie = features.movie_features_build(spark, odd_dir, settings=settings).first()
    assert (
        len(movie.title_emb),
        len(movie.overview_emb),
        len(movie.language_flags),
    ) == (8, 8, 8)


def test_refresh_rebuilds_partial_outputs_and_skips_complete_ones(
    spark, odd_dir, store, tmp_path
):
    resumed_store = FeatureStore(spark, tmp_path)
    tables = SourceTables(spark, odd_dir)
    assert resumed_store.refresh(tables, until="movie_features") == {
        "movie_features": "built"
    }
    spark.range(1).write.parquet(f"{tmp_path}/user_features/v00000001")
    assert resumed_store.refresh(tables) == {
        "movie_features": "skipped",
        "user_features": "built",
        "ratings": "built",
    }
    assert sorted(resumed_store.users().rows.drop("stats").collect()) == sorted(
        store.users().rows.drop("stats").collect()
    )

    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    assert set(
        resumed_store.refresh(SourceTables(spark, "no sources are read")).values()
    ) == {"skipped"}
    assert mtimes == {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}


def test_rejects_table_without_single_unique_id_key(store):
    with pytest.raises(ValueError, match="single id key"):
        FeatureTable.load(store.outputs["movie_features"], "user_id")
    users = store.users()
    with pytest.raises(ValueError, match="more than one row"):
        ModelInputs.of(
            replace(users, rows=users.rows.union(users.rows)), store.ratings()
        )


def test_variance_spectrum_matches_numpy_svd(spark, odd_dir, store):
    spectrum = (
        features.feature_variance_spectrum(spark, odd_dir, store.folder)
        .orderBy("component")
        .collect()
    )
    for side, sql in (
        ("movie", features_sql.MOVIE_FEATURES),
        ("user", features_sql.USER_FEATURES),
    ):
        matrix = np.array(
            [
                np.hstack(list(row.values())[1:])
                for row in run_sql(odd_dir, sql).to_pylist()
            ],
            float,
        )
        nonconstant = matrix[:, matrix.std(axis=0) > 1e-9]
        variances = (
            np.linalg.svd(
                (nonconstant - nonconstant.mean(axis=0)) / nonconstant.std(axis=0),
                compute_uv=False,
            )
            ** 2
        )
        expected = (variances / variances.sum())[:50]
        assert [
            row.variance_ratio for row in spectrum if row.side == side
        ] == pytest.approx(expected, abs=1e-6)
