"""K-means clustering of sites by their daily temperature profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    lit,
    pmod,
    sqrt,
    when,
)

from fleetring.functions.times import SECONDS_PER_DAY, period_index

N_BLOCKS = 6
N_CLUSTERS = 4
SEEDS = (1, 2, 3)


def build_daily_profiles(wide_df: DataFrame) -> DataFrame:
    """Return each device's mean temperature per block of the UTC day, centred on the mean of the blocks."""
    block_index = pmod(period_index("ts", SECONDS_PER_DAY // N_BLOCKS), N_BLOCKS)
    block_means = [avg(when(block_index == i, col("temp_c"))) for i in range(N_BLOCKS)]
    overall_mean = sum(block_means[1:], block_means[0]) / N_BLOCKS
    profile = when(
        overall_mean.isNotNull(), array(*(mean - overall_mean for mean in block_means))
    )
    return wide_df.groupBy("devname").agg(profile.alias("profile")).dropna()


def cluster_profiles(profiles_df: DataFrame, n_clusters: int = N_CLUSTERS) -> DataFrame:
    """Add ``cluster_id`` from the lowest-cost of several k-means runs. The clustering is deterministic."""
    if profiles_df.isEmpty():
        return profiles_df.withColumn("cluster_id", lit(0))
    # Seeded initialisation samples rows by position, so partitioning and row order must be deterministic.
    n_partitions = int(
        profiles_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    vectors_df = profiles_df.withColumn("features", array_to_vector(col("profile")))
    train_df = (
        vectors_df.repartition(n_partitions, "devname")
        .sortWithinPartitions("devname")
        .persist()
    )
    try:
        # The block solver fails when there are fewer distinct profiles than clusters.
        kmeans = KMeans(k=n_clusters, predictionCol="cluster_id", solver="row")
        models = [kmeans.setSeed(seed).fit(train_df) for seed in SEEDS]
    finally:
        train_df.unpersist()
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.6g}")
    )
    return best_model.transform(vectors_df).drop("features")


def cluster_centres(clustered_df: DataFrame) -> DataFrame:
    centroid = array(*(avg(col("profile")[i]) for i in range(N_BLOCKS)))
    return clustered_df.groupBy("cluster_id").agg(
        count("*").alias("n_devices"), centroid.alias("centre")
    )


def add_centroid_distances(
    clustered_df: DataFrame, centroids_df: DataFrame
) -> DataFrame:
    """Add each profile's Euclidean distance to its centroid. ``centroids_df`` has one row per cluster."""
    return clustered_df.join(broadcast(centroids_df), "cluster_id").select(
        "devname",
        "profile",
        "cluster_id",
        _euclidean_distance(col("profile"), col("centre")).alias("distance"),
    )


def _euclidean_distance(a: Column, b: Column) -> Column:
    return sqrt(sum(((a[i] - b[i]) ** 2 for i in range(N_BLOCKS)), lit(0.0)))
