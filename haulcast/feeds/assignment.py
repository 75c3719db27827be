"""Assignment feed: the crew assigned to each load. Also serves as a template for new feeds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from haulcast.feeds.base import Feed
from haulcast.functions.text import null_if_empty
from haulcast.operators.filters import filter_not_deleted
from haulcast.operators.joins import join_skewed
from haulcast.sources.warehouse import Warehouse


class AssignmentFeed(Feed):
    """Feed with one document per load, tractor and driver.

    Assignments have no customer or update timestamp, so every run does a full extract and relies
    solely on the ledger to prevent duplicate deliveries.
    """

    name = "assignment"
    endpoint = "/loads/assignment-requests"
    source_table = "driver_assignments"
    source_id = "driver_assignment_id"
    payload_columns = ("load_number", "tractor_identifier", "driver1_name")

    def enrich(self, warehouse: Warehouse, customers: Sequence[str]) -> DataFrame:
        loads_df = warehouse["routes"].select("route_id", "load_number")
        return join_skewed(
            filter_not_deleted(warehouse[self.source_table]),
            loads_df,
            "route_id",
            "left",
        )

    def skip_reason(self) -> Column:
        return when(null_if_empty(col("load_number")).isNull(), "missing_load_number")

    def key_parts(self) -> Sequence[Column]:
        return col("load_number"), col("tractor_identifier"), col("driver1_name")

    def with_payload(self, df: DataFrame) -> DataFrame:
        payload = struct(
            col("load_number").alias("loadNumber"),
            col("tractor_identifier").alias("tractor"),
            col("driver1_name").alias("driver"),
        )
        return df.withColumn("payload", payload)
