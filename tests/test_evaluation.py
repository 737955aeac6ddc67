from dataclasses import replace

from pyspark.sql import functions as F
from matinee.plans.common_sql import PAIR_HASH, VALID_RATINGS
from matinee.sources.tables import SourceTables

KNOWN_PAIRS_SQL = f"""
WITH {VALID_RATINGS}, remaining AS (FROM valid WHERE {PAIR_HASH} % 5 <> 0)
SELECT count(*) FROM valid SEMI JOIN remaining a USING (user_id) SEMI JOIN remaining b USING (movie_id)
WHERE {PAIR_HASH} % 5 = 0"""


def test_filter_changes_source_version(spark, odd_dir):
    unfiltered = SourceTables(spark, odd_dir)
    assert replace(unfiltered, filters={"ratings": F.col("rating") > 3}).versions(
        ["ratings"]
    ) != unfiltered.versions(["ratings"])
