"""The rating scale, and the stable hash that assigns a user-movie pair to a split."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RATING_SCALE = (0.5, 5.0)
DEFAULT_SEED = 42


def is_valid_rating(rating: str = "rating") -> Column:
    """Check whether a rating is between 0.5 and 5 inclusive. Returns false for NaN and null for null input."""
    low, high = RATING_SCALE
    return F.expr(f"{rating} >= {low}D AND {rating} <= {high}D")


def clip(value: str, scale: tuple[float, float] = RATING_SCALE) -> Column:
    """Clip the value to the rating scale."""
    low, high = scale
    return F.expr(f"least(greatest({value}, {low}D), {high}D)")


def pair_bucket(n_buckets: int, seed: int = DEFAULT_SEED) -> Column:
    """Hash ``user_id`` and ``movie_id`` into a zero-based bucket. Uses MD5 so other systems can reproduce it."""
    digest = f"md5(concat_ws(':', '{seed}', string(user_id), string(movie_id)))"
    return F.expr(f"int(bigint(conv(left({digest}, 8), 16, 10)) % {n_buckets})")
