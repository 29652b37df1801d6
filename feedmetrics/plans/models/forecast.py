"""Per-store visitor forecasts, backtested on a holdout period.

The model predicts each store's median for each day of the week. Medians are robust to counter
spikes and the holiday season, and the day of the week explains most of the remaining variation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmetrics.operators.lookup import join_lookup
from feedmetrics.operators.percentiles import exact_percentiles
from feedmetrics.operators.validation import filter_dated_records
from feedmetrics.sources.tables import read_table

HOLDOUT_DAYS = 14

# Weekdays are indexed from 0 (Monday) to 6; this sentinel represents all days combined.
_ALL_WEEKDAYS_INDEX = 7


def get_daily_visits(records: DataFrame) -> DataFrame:
    """Return the ID, store, date and visitor count of each valid, dated record, deduplicated."""
    columns = ["record_id", "store_id", "business_date", "visitors"]
    return filter_dated_records(records).select(*columns).distinct()


def fit_weekday_medians(visits: DataFrame) -> DataFrame:
    """Compute each store's `baseline_visitors` and `weekday_visitors` array (null for unseen days)."""
    exploded = visits.withColumn(
        "day",
        F.explode(F.array(F.weekday("business_date"), F.lit(_ALL_WEEKDAYS_INDEX))),
    )
    medians = exact_percentiles(
        exploded, ["store_id", "day"], "visitors", {"median": 50}
    )
    *weekday_medians, overall_median = (
        F.max(F.when(F.col("day") == day, F.col("median")))
        for day in range(_ALL_WEEKDAYS_INDEX + 1)
    )
    return medians.groupBy("store_id").agg(
        overall_median.alias("baseline_visitors"),
        F.array(*weekday_medians).alias("weekday_visitors"),
    )


def predict_visitors(model: DataFrame, store_dates: DataFrame) -> DataFrame:
    """Add the baseline and forecast for each `business_date` whose `store_id` is in the model."""
    weekday_median = F.get("weekday_visitors", F.weekday("business_date"))
    forecast = F.coalesce(weekday_median, "baseline_visitors").cast("double")
    return join_lookup(store_dates, model, ["store_id"]).select(
        *store_dates.columns, "baseline_visitors", forecast.alias("predicted_visitors")
    )


def backtest(records: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Forecast the records in the last `holdout_days` days using a model fitted on earlier data.

    Stores without training data get no forecast. `baseline_visitors`, the store's overall median,
    is the naive baseline to evaluate the forecast against.
    """
    max_date = filter_dated_records(records).agg(F.max("business_date")).first()[0]
    is_holdout = F.col("business_date") > F.date_sub(
        F.lit(max_date).cast("date"), holdout_days
    )
    visits = get_daily_visits(records)
    return predict_visitors(
        fit_weekday_medians(visits.filter(~is_holdout)), visits.filter(is_holdout)
    )


def visitor_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the last two weeks and return predicted and actual visitors for each store."""
    return backtest(read_table(spark, data_dir, "store_records"))
