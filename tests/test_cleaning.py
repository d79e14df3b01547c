"""Masking and trimming of odd values."""

from pyspark.sql import functions as F

from opsframe.functions.masking import mask_email


def test_emails_without_a_domain_are_masked_whole(spark):
    # Invented addresses.
    rows = spark.createDataFrame([("ann@example.test",), ("ann",), (None,)], "email string")
    assert [r[0] for r in rows.select(mask_email(F.col("email"))).collect()] == ["xxx@example.test", "xxx", None]
