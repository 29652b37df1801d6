"""K-means segmentation of stores by weekly visitor profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmetrics.operators.percentiles import exact_percentiles
from feedmetrics.plans.models.forecast import get_daily_visits
from feedmetrics.sources.tables import read_table
from feedmetrics.sources.workspace import checkpoint

SEGMENTS = 4
WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

# Stop restarting k-means once its cost is at most this fraction of the total sum of squares.
_TARGET_COST_RATIO = 0.1


def build_weekly_profiles(records: DataFrame) -> DataFrame:
    """Return median visitors per weekday, normalized to sum to 1, for stores with a full week."""
    visits = get_daily_visits(records).withColumn("day", F.weekday("business_date"))
    medians = exact_percentiles(visits, ["store_id", "day"], "visitors", {"median": 50})
    median = F.col("median").cast("double")
    shares = (
        F.try_divide(F.max(F.when(F.col("day") == day, median)), F.sum(median)).alias(
            name
        )
        for day, name in enumerate(WEEKDAYS)
    )
    return medians.groupBy("store_id").agg(*shares).dropna()


def cluster_profiles(
    profiles: DataFrame, k: int = SEGMENTS, max_runs: int = 5
) -> DataFrame:
    """Return each store's k-means segment and its distance from the segment's centroid."""
    assigned = _assign_segments(checkpoint(profiles), k, max_runs)
    centroids = assigned.groupBy("segment_no").agg(
        F.struct(*(F.avg(day).alias(day) for day in WEEKDAYS)).alias("center")
    )
    distance = F.sqrt(sum((F.col(day) - F.col("center")[day]) ** 2 for day in WEEKDAYS))
    return assigned.join(F.broadcast(centroids), "segment_no").select(
        "store_id",
        (F.col("saturday") + F.col("sunday")).alias("weekend_share"),
        "segment_no",
        distance.alias("center_distance"),
    )


def _assign_segments(profiles: DataFrame, k: int, max_runs: int) -> DataFrame:
    """Add `segment_no`, trying up to `max_runs` seeds as k-means can hit a poor local optimum."""
    total_sum_squares = profiles.agg(
        sum(map(F.var_pop, WEEKDAYS)) * F.count("*")
    ).first()[0]
    if not total_sum_squares:
        # Spark's k-means fails with fewer than two distinct points.
        return profiles.withColumn("segment_no", F.lit(0))

    features = profiles.withColumn("features", array_to_vector(F.array(*WEEKDAYS)))
    models = []
    for seed in range(max_runs):
        models.append(KMeans(k=k, seed=seed, predictionCol="segment_no").fit(features))
        if models[-1].summary.trainingCost <= total_sum_squares * _TARGET_COST_RATIO:
            break
    return min(models, key=lambda model: model.summary.trainingCost).transform(features)


def store_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stores into four segments by weekly visitor profile."""
    return cluster_profiles(
        build_weekly_profiles(read_table(spark, data_dir, "store_records"))
    )
