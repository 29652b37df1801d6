"""Revenue as a rate per visitor, fitted for each region by least absolute errors.

The error of a record is |revenue - rate x visitors| = visitors x |revenue / visitors - rate|. The
optimal rate is therefore the visitor-weighted median of the per-record rates, and can be computed
exactly without iterating.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmetrics.operators.lookup import join_lookup
from feedmetrics.operators.percentiles import weighted_percentiles
from feedmetrics.operators.validation import filter_valid_records
from feedmetrics.sources.tables import read_table, write_table
from feedmetrics.sources.workspace import new_scratch_path

_RATE_EPSILON = 2.0**-64


def fit_rates(records: DataFrame) -> DataFrame:
    """Fit `revenue_rate` for each region that has a record with both revenue and visitors."""
    rate = (F.col("daily_revenue") / F.col("visitors")).alias("rate")
    weighted_rates = (
        records.filter((F.col("daily_revenue") >= 0) & (F.col("visitors") > 0))
        .groupBy("region", rate)
        .agg(F.sum(F.col("visitors").cast("decimal(19,0)")).alias("weight"))
    )
    return weighted_percentiles(
        weighted_rates,
        ["region"],
        "rate",
        {"revenue_rate": 50},
        lowest_band=_RATE_EPSILON,
    )


def estimate_missing_revenue(records: DataFrame) -> DataFrame:
    """Return each region's fitted rate, mean absolute error and total imputed revenue.

    Negative revenue is treated as missing, and duplicate records are counted once.
    """
    columns = ["record_id", "region", "visitors", "daily_revenue"]
    deduplicated = write_table(
        filter_valid_records(records).select(*columns).distinct().drop("record_id"),
        new_scratch_path(records.sparkSession, "records"),
    )
    is_training = F.coalesce(F.col("daily_revenue") >= 0, F.lit(False))
    estimate = F.col("revenue_rate") * F.col("visitors")
    abs_error = F.abs(F.col("daily_revenue") - estimate)
    return (
        join_lookup(deduplicated, fit_rates(deduplicated), ["region"])
        .groupBy("region")
        .agg(
            F.count_if(is_training).alias("training_records"),
            F.first("revenue_rate").alias("revenue_rate"),
            F.avg(F.when(is_training, abs_error)).alias("mean_abs_error"),
            F.count_if(~is_training).alias("lacking_records"),
            F.sum(F.when(is_training, 0.0).otherwise(estimate)).alias(
                "estimated_revenue"
            ),
        )
    )


def revenue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit revenue per visitor for each region and estimate the unreported revenue."""
    return estimate_missing_revenue(read_table(spark, data_dir, "store_records"))
