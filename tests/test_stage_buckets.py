"""Pipeline stages preserve the bucketing of large, wide order tables."""

from ordersentry import Workspace
from ordersentry.orders import facts
from ordersentry.sources.storage import BucketSpec


def test_bucket_metadata_is_invalidated_by_external_overwrite(spark, workspace):
    workspace.write_table("numbers", spark.range(5))
    assert (
        workspace.write_table(
            "numbers", spark.range(9), buckets=BucketSpec("id", 2)
        ).count()
        == 9
    )
    Workspace(spark, workspace.root).write_table("numbers", spark.range(3))
    assert workspace.table("numbers").count() == 3


def test_skewed_order_is_not_shuffled_to_single_partition(spark, as_if_large):
    skewed_df = spark.range(400, numPartitions=4).selectExpr("'huge' AS order_id")
    partition_ids_df = facts.bucket_by_order(
        skewed_df, BucketSpec("order_id", 2)
    ).selectExpr("spark_partition_id()")
    assert partition_ids_df.distinct().count() == 4
