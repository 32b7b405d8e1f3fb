"""Feature-store artifacts and stream restarts."""

import os
import tempfile

import pytest
from sponsorlab.sources.tables import read_table


def test_missing_table_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        read_table(spark, tempfile.mkdtemp(), "impressions")


def test_json_lines_dumps_land_like_parquet(spark, small_root):
    from sponsorlab.sources.ingest import ingest_restaurant_tables
    dumps = tempfile.mkdtemp(prefix="dumps-")
    for name in ("businesses", "reviews", "users"):
        read_table(spark, small_root, name).write.json(os.path.join(dumps, f"{name}.json"))
    from_json = ingest_restaurant_tables(spark, dumps, tempfile.mkdtemp(prefix="land-json-"), fmt="json")
    from_parquet = ingest_restaurant_tables(spark, small_root, tempfile.mkdtemp(prefix="land-pq-"))
    assert sorted(from_json.collect()) == sorted(from_parquet.collect())
    with pytest.raises(FileNotFoundError):
        ingest_restaurant_tables(spark, tempfile.mkdtemp(), tempfile.mkdtemp(), fmt="json")
