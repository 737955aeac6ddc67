"""No job uses features of other settings, another encoder or other sources without saying so."""

from functools import partial

import pytest

from matinee.features.store import FeatureSettings, FeatureStore
from matinee.runtime.arrays import create_small_dataframe
from matinee.sources.lineage import content_digest
from matinee.sources.tables import SourceTables
from matinee.text.encoders import ModelEncoder
from tests import made_up
from tests.exported_models import HashingEncoder


def test_digest_depends_on_content_but_not_row_order(spark):
    tables = [
        [(1, None), (2, 3)],
        [(2, 3), (1, None)],
        [(None, 1), (2, 3)],
        [(1, None), (2, 3), (2, 3)],
        [],
    ]
    digests = [
        content_digest(create_small_dataframe(spark, rows, "a int, b int"))
        for rows in tables
    ]
    assert digests[0] == digests[1] and len(set(digests)) == 4


def test_rebuilds_only_outputs_affected_by_source_or_encoder_change(
    spark, tmp_path, caplog
):
    rows = made_up.edge_case_tables()
    tables = SourceTables(spark, made_up.write_tables(tmp_path, **rows))
    store = FeatureStore(spark, tmp_path / "store")

    def refresh_and_list_built(**options) -> list[str]:
        return [
            name
            for name, action in store.refresh(tables, **options).items()
            if action == "built"
        ]

    assert (
        len(
            refresh_and_list_built(
                settings=FeatureSettings(
                    encoder=ModelEncoder(partial(HashingEncoder, 8), width=8)
                )
            )
        )
        == 3
    )
    assert (
        refresh_and_list_built() == ["movie_features"]
        and refresh_and_list_built() == []
    )
    made_up.write_tables(
        tmp_path, encoder_tokens=rows["encoder_tokens"][1:], tag_events=[]
    )
    assert (
        refresh_and_list_built(pinned=True) == ["movie_features"]
        and "tag_events" in caplog.text
    )
    assert refresh_and_list_built() == ["user_features"]
