"""File sources: CSV with a column subset and forecast files of both shapes."""

from pyspark.sql import types as T


def test_missing_optional_table_is_empty_and_typed(spark, tmp_path):
    from atelier.sources.tables import SCHEMAS, read_optional
    df = read_optional(spark, str(tmp_path), "wishlist")
    assert df.count() == 0 and df.schema == SCHEMAS["wishlist"]
