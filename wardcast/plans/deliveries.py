"""Incremental loads of clinical tables, refreshing views and predictions after each batch."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.clinical.cohort import LABEL
from wardcast.plans.features import MATRIX_VIEW, register_views, store_matrix
from wardcast.plans.scoring import score_and_store_predictions
from wardcast.session import create_small_dataframe
from wardcast.sources.scratch import short_lived_scratch
from wardcast.sources.warehouse import Warehouse

_CONTROL_TOTALS_SCHEMA = (
    "delivery string, matrix_rows long, readmissions long, condition_total long, "
    "rows_with_bp long, medication_total long, stored_predictions long"
)


def ingest_delivery(
    warehouse: Warehouse, batch_id: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Append a batch to the warehouse tables and return one row of post-load control totals.

    The first batch must include all five clinical tables, and trains the model if none is saved.
    The session's feature views are refreshed immediately and all discharges are rescored.
    Replaying the latest batch with the same ``batch_id`` does not duplicate rows.

    The feature matrix is materialized once per batch and reused by training, scoring and the view.
    """
    spark = warehouse.spark
    warehouse_dir = warehouse.home.path
    for name, df in tables.items():
        warehouse.table(name).append(df, batch_id=batch_id)
    with short_lived_scratch(spark):
        feature_matrix = store_matrix(warehouse)
        register_views(spark, warehouse_dir)
        prediction_count = score_and_store_predictions(
            spark, warehouse_dir, warehouse_dir, feature_matrix
        ).count()
    warehouse.table("readmission_predictions").free_replaced()

    totals_df = spark.table(MATRIX_VIEW).agg(
        F.count("*"),
        F.sum(LABEL),
        F.sum("active_conditions"),
        F.count("avg_systolic_bp"),
        F.sum("unique_medications_prescribed"),
    )
    return create_small_dataframe(
        spark,
        [(batch_id, *(n or 0 for n in totals_df.first()), prediction_count)],
        _CONTROL_TOTALS_SCHEMA,
    )
