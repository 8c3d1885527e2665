"""Entry points that run a stage and its dependencies on a directory of Parquet source tables.

Results are written to ``output_dir``, or to a scratch directory if it is not set.
"""

from pyspark.sql import DataFrame, SparkSession

from ordersentry.columns import ORDER_ID
from ordersentry.evaluation.comparison import AUC_METRICS, MODEL
from ordersentry.functions.confusion import COUNTS
from ordersentry.orders.features import build_feature_table, build_scoreable_orders
from ordersentry.orders.history import CUSTOMER
from ordersentry.orders.labels import LABEL_COLUMNS
from ordersentry.plans import exploration, training
from ordersentry.settings import Settings
from ordersentry.sources.shop import Shop
from ordersentry.sources.storage import scratch_scope
from ordersentry.sources.workspace import Workspace

Folder = str | None

# End dates of the expanding windows used to retrain the model.
RETRAINING_DATES = ("2018-03-01", "2018-06-01", "2018-09-01")


def build_featured_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: Folder = None,
    policy: str = "status",
) -> DataFrame:
    """Write and return the feature table: every labelled order with its target and features."""
    shop = Shop.from_parquet(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    with scratch_scope():
        return workspace.write_table(
            "featured", build_feature_table(shop, False, policy)
        )
