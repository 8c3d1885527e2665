"""Structured Streaming jobs over Parquet file sources.

Each job checkpoints to the workspace and resumes from there. No job uses a watermark, so
late-arriving rows are never dropped. State per order, customer or request is kept in the job's
output table rather than in executor memory.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ordersentry.columns import ORDER_ID
from ordersentry.functions.sql import (
    aggregate,
    explode_rows,
    with_columns,
    flag,
    literal,
)
from ordersentry.orders.facts import join_facts, dated_review_expr, get_shop_line_facts
from ordersentry.orders.history import CATEGORY, CUSTOMER, SELLER, Dimension
from ordersentry.orders.labels import HAS_PROBLEM_STATUS, IS_LABELLED
from ordersentry.serving.model import RiskModel
from ordersentry.serving.monitoring import LOG_METRICS
from ordersentry.serving.scoring import serve_requests
from ordersentry.sources.schemas import (
    CUSTOMERS,
    ORDERS,
    PREDICTION_LOG_SCHEMA,
    REQUEST_SCHEMA,
    REVIEWS,
)
from ordersentry.sources.shop import Shop, cast_to_schema
from ordersentry.sources.storage import join_path, exists, materialize
from ordersentry.sources.workspace import Workspace
from ordersentry.streaming.upsert import UpsertTable

DAILY_METRICS_TABLE = "daily_prediction_figures"


@dataclass(frozen=True)
class FileStreamSource:
    """A directory of incoming Parquet files and its trigger settings.

    If ``every`` is a trigger interval, such as "1 minute", the job runs indefinitely. Otherwise it
    processes the available files, ``files_per_batch`` at a time, and stops.
    """

    folder: str
    files_per_batch: int | None = None
    every: str | None = None

    def read(self, workspace: Workspace, schema: str) -> DataFrame:
        """Return a streaming DataFrame over the directory with the given schema."""
        if not exists(workspace.spark, self.folder):
            raise FileNotFoundError(f"The feed {self.folder} is absent")
        reader = workspace.spark.readStream.schema(schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(str(self.folder))

    def start(
        self, writer: DataStreamWriter, workspace: Workspace, job_name: str
    ) -> StreamingQuery:
        """Start the query, resuming from the workspace checkpoint for ``job_name``."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        checkpoint_dir = join_path(workspace.root, "streams", job_name, "progress")
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", checkpoint_dir)
            .start()
        )


def score_requests(feed: FileStreamSource, workspace: Workspace) -> StreamingQuery:
    """Score incoming requests with the saved model; each is logged or quarantined exactly once."""
    model = RiskModel.load(workspace)
    writer = feed.read(workspace, REQUEST_SCHEMA).writeStream
    writer = writer.foreachBatch(
        lambda batch_df, _: serve_requests(batch_df, model, workspace)
    )
    return feed.start(writer, workspace, "score_requests")


def track_daily_figures(feed: FileStreamSource, workspace: Workspace) -> StreamingQuery:
    """Aggregate a prediction log stream into daily volume, mean risk and high-risk count."""
    window_start = F.expr(
        "CAST(CAST(created_at AS DATE) AS TIMESTAMP_NTZ) AS window_start"
    )
    daily_df = aggregate(
        feed.read(workspace, PREDICTION_LOG_SCHEMA).groupBy(window_start), LOG_METRICS
    )

    # The state is one row per day, so each batch can overwrite the whole table.
    def write_batch(batch_df: DataFrame, _: int) -> None:
        workspace.write_table(DAILY_METRICS_TABLE, batch_df)

    writer = daily_df.writeStream.outputMode("complete").foreachBatch(write_batch)
    return feed.start(writer, workspace, DAILY_METRICS_TABLE)


def latest_review_table(workspace: Workspace) -> UpsertTable:
    """Return the table of latest review values per order, each with its source review date."""
    score_expr = f"max({dated_review_expr('review_score', 'score_date')})"
    message_expr = f"max({dated_review_expr('review_comment_message', 'message_date')})"
    return UpsertTable(
        join_path(workspace.root, "streams", "latest_reviews"),
        "order_id string, review_score int, review_creation_date timestamp_ntz, "
        "review_comment_message string, score_date timestamp_ntz, message_date timestamp_ntz",
        [ORDER_ID],
        {
            "review_score": f"{score_expr}.value",
            "review_creation_date": "max(review_creation_date)",
            "review_comment_message": f"{message_expr}.value",
            "score_date": f"{score_expr}.date",
            "message_date": f"{message_expr}.date",
        },
    )


def track_latest_reviews(
    feed: FileStreamSource, workspace: Workspace
) -> StreamingQuery:
    """Upsert reviews into ``latest_review_table``; older reviews never overwrite newer values."""
    reviews_df = cast_to_schema(feed.read(workspace, REVIEWS.raw_schema), REVIEWS)
    updates_df = with_columns(
        reviews_df,
        dict.fromkeys(["score_date", "message_date"], "review_creation_date"),
    )
    writer = updates_df.writeStream.foreachBatch(latest_review_table(workspace).upsert)
    return feed.start(writer, workspace, "latest_reviews")


def history_totals_table(workspace: Workspace) -> UpsertTable:
    """Return the table of running totals per customer, seller and category.

    It holds the labelled order count, problematic order count and problematic rate.
    """
    return UpsertTable(
        join_path(workspace.root, "streams", "history_totals"),
        "dimension string, segment string, order_count bigint, problematic_count bigint, "
        "problematic_rate double",
        ["dimension", "segment"],
        {
            "order_count": "sum(order_count)",
            "problematic_count": "sum(problematic_count)",
            "problematic_rate": "sum(problematic_count) / sum(order_count)",
        },
    )


def _compute_history_increments(
    batch_df: DataFrame, customers_df: DataFrame, line_facts_df: DataFrame
) -> DataFrame:
    """Compute the increments to customer, seller and category totals for a batch of orders.

    The static tables are first joined to the batch with an inner or semi join, so neither is
    shuffled when the batch is small enough to broadcast.
    """
    count_exprs = {"order_count": "1L", "problematic_count": flag(HAS_PROBLEM_STATUS)}
    orders_df = with_columns(batch_df.filter(IS_LABELLED), count_exprs)

    def explode_dimensions(df: DataFrame, *dimensions: Dimension) -> DataFrame:
        segments_expr = explode_rows(
            [{"dimension": literal(d.name), "segment": d.key} for d in dimensions]
        )
        return df.selectExpr(segments_expr, *count_exprs).filter("segment IS NOT NULL")

    customer_counts_df = aggregate(
        orders_df.groupBy(CUSTOMERS.key), {n: f"sum({n})" for n in count_exprs}
    )
    with_customer_df = customer_counts_df.join(customers_df, CUSTOMERS.key)
    with_lines_df = join_facts(
        orders_df, line_facts_df.join(orders_df.select(ORDER_ID), ORDER_ID, "left_semi")
    )
    return explode_dimensions(with_customer_df, CUSTOMER).unionByName(
        explode_dimensions(with_lines_df, SELLER, CATEGORY)
    )


def track_history_totals(
    feed: FileStreamSource, shop: Shop, workspace: Workspace
) -> StreamingQuery:
    """Add incoming orders to ``history_totals_table``. Each order must arrive exactly once.

    Order lines, customers and products are read from ``shop`` as of job start.
    """
    totals_table = history_totals_table(workspace)
    customers_df = shop.table(CUSTOMERS).select(CUSTOMERS.key, CUSTOMER.key)
    line_facts_df = materialize(get_shop_line_facts(shop, [SELLER.key, CATEGORY.key]))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_table.upsert(
            _compute_history_increments(batch_df, customers_df, line_facts_df), batch_id
        )

    writer = feed.read(workspace, ORDERS.raw_schema).writeStream.foreachBatch(
        upsert_batch
    )
    return feed.start(writer, workspace, "history_totals")
