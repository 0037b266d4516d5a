"""What the trees for personal data learn from. All proposals are made up for the test."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from roadlens.llm import pii


def _proposals(spark, rows):
    """Proposals of which those with ten digits are confirmed. Mailboxes only have the greatest hashes of places."""
    found = spark.range(rows).select(
        F.col("id").alias("doc_id"), F.struct(F.lit(0).alias("start"), F.lit("number").alias("kind")).alias("span"),
        (F.col("id") % 2 == 0).alias("confirmed"),
        *(F.when(F.lit(n == "digits") & (F.col("id") % 2 == 0), 10.0).otherwise(1.0).alias(n) for n in pii.FEATURES))
    nth = F.row_number().over(Window.orderBy(F.xxhash64("doc_id", F.lit(0), F.lit("mailbox"))))
    return found.withColumn("nth", nth).withColumn("span", F.struct(
        F.lit(0).alias("start"), F.when(F.col("nth") > rows - 2000, "mailbox").otherwise("number").alias("kind")))


def test_trees_and_thresholds_come_from_all_proposals(spark):
    found = _proposals(spark, 40_000)
    _, thresholds = pii.fit_trees(found)
    assert set(thresholds) == {"number", "mailbox"}


def test_no_part_of_the_proposals_is_left_out_of_the_thresholds(spark):
    place = F.xxhash64("doc_id", "span.start", "span.kind")
    for quarter in (0, 3):
        found = _proposals(spark, 4_000).where(F.pmod(place, F.lit(4)) != quarter)
        _, thresholds = pii.fit_trees(found)
        assert set(thresholds) == {"number", "mailbox"}


def test_splits_are_looked_for_in_all_rows(spark):
    found = _proposals(spark, 12_000).withColumn("length", F.col("doc_id").cast("double"))
    model, _ = pii.fit_trees(found)
    assert model.getOrDefault("maxBins") ** 2 >= 12_000
