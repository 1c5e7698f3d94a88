"""Synthetic customer data in which every fifth customer has zero tenure and churns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.runtime.scratch import materialize
from churnforge.schema import TABLE_SCHEMAS


def make_new_customers(
    spark: SparkSession, num_rows: int, table: str = "customer_snapshot"
) -> DataFrame:
    exprs = {
        "customer_id": "id",
        "update_id": "id",
        "churn": "id % 5 = 0",
        "tenure": "id % 5 * 7",
    }
    exprs |= dict.fromkeys(["exported_at", "received_at"], "'2024-01-01'")
    columns = [
        F.expr(exprs.get(field.name, "id % 2")).cast(field.dataType).alias(field.name)
        for field in TABLE_SCHEMAS[table]
    ]
    return materialize(
        spark.range(num_rows, numPartitions=1).select(*columns), "newcomers"
    )
