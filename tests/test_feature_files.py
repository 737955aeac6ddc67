"""Tests for training from user-supplied feature files. All data is synthetic."""

import numpy as np
import pandas as pd
import pytest

from matinee.features.files import FeatureFiles


@pytest.fixture
def frames():
    rng = np.random.default_rng(0)
    users = pd.DataFrame(
        {"bias": rng.normal(50, 9, 60), "id": range(60), "a.b `c`": 7, "Größe": 0.5}
    )
    items = pd.DataFrame(
        {
            "id": np.arange(40, dtype=np.int32),
            "quality": rng.normal(size=40),
            "old": True,
        }
    )
    ratings = pd.DataFrame(
        {"userId": rng.integers(50, size=1501), "itemId": rng.integers(42, size=1501)}
    )
    rating_offset = (users.bias[ratings.userId].to_numpy() - 50) / 20 + items.quality[
        ratings.itemId % 40
    ].to_numpy() / 2
    return {
        "users": users,
        "items": items,
        "ratings": ratings.assign(rating=6 + rating_offset),
    }


def write_input_files(folder, frames: dict) -> list[str]:
    for name, frame in frames.items():
        frame.to_parquet(folder / f"{name}.parquet", index=False)
    (folder / "scaled.txt").write_text("bias\r\na.b `c`\n")
    return [
        *[str(folder / f"{name}.parquet") for name in frames],
        str(folder / "scaled.txt"),
    ]


@pytest.mark.parametrize(
    ("spoil", "message"),
    [
        (lambda users: users.rename(columns={"id": "user"}), "key id"),
        (lambda users: users.drop(columns="bias"), "lacks the listed features"),
        (lambda users: users.assign(name="text"), "numeric features"),
        (lambda users: users.assign(id=3), "more than one row"),
        (lambda users: users.assign(bias=np.inf), "not finite"),
    ],
)
def test_rejects_invalid_feature_files(spark, tmp_path, frames, spoil, message):
    files = FeatureFiles(
        spark, *write_input_files(tmp_path, {**frames, "users": spoil(frames["users"])})
    )
    with pytest.raises(ValueError, match=message):
        files.inputs()
