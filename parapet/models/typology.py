"""Cluster H3 cells into urban form types with k-means."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parapet.session import checkpoint, checkpoint_observing
from parapet.sources.tables import write_parquet

FEATURES = {
    "log_building_count": "ln(building_count)",
    "log_avg_sqm": "ln(avg_sqm)",
    "residential_share": "residential_share",
}
CELLS_PER_TASK = 500_000


def with_cell_type(cells: DataFrame, folder: str, num_clusters: int = 5) -> DataFrame:
    """Add ``cell_type``, where 1 is the least dense type, and save the per-type feature means and scaling parameters."""
    # Round away floating-point noise from the order in which areas were summed, which varies between runs.
    features = {
        name: F.expr(f"round({formula}, 9)") for name, formula in FEATURES.items()
    }
    moments = {
        name: F.array(F.avg(feature), F.stddev_pop(feature))
        for name, feature in features.items()
    }
    cells, metrics = checkpoint_observing(cells, count=F.count("*"), **moments)
    scaling = {
        name: [round(moment or 0.0, 9) for moment in metrics[name]] for name in features
    }
    standardised = [
        (features[name] - mean) / std for name, (mean, std) in scaling.items() if std
    ]
    clustered = (
        _cluster(cells, standardised, num_clusters, metrics["count"])
        if standardised
        else cells.withColumn("cell_type", F.lit(1))
    )
    write_parquet(_summarise_clusters(clustered, scaling), folder)
    return clustered


def _cluster(
    cells: DataFrame, features: list[Column], num_clusters: int, cell_count: int
) -> DataFrame:
    # Seeded initialisation depends on partitioning and row order, so derive both from the cells alone.
    partitioned = cells.repartition(
        math.ceil(cell_count / CELLS_PER_TASK), "h3_cell"
    ).sortWithinPartitions("h3_cell")
    dataset = checkpoint(
        partitioned.withColumn("features", array_to_vector(F.array(*features)))
    )
    model = KMeans(k=num_clusters, seed=0, tol=0.02).fit(dataset)
    centres = [centre.tolist() for centre in model.clusterCenters()]
    cluster_to_type = F.lit([sorted(centres).index(centre) + 1 for centre in centres])
    return model.transform(dataset).select(
        *cells.columns, cluster_to_type[F.col("prediction")].alias("cell_type")
    )


def _summarise_clusters(
    clustered: DataFrame, scaling: dict[str, list[float]]
) -> DataFrame:
    """Return one row per type and feature, with its mean and the overall mean and standard deviation used to scale it."""
    structs_sql = ", ".join(
        f"struct('{name}' AS feature, avg({FEATURES[name]}) AS mean, {mean}D AS overall_mean, {std}D AS overall_std)"
        for name, (mean, std) in scaling.items()
    )
    return (
        clustered.groupBy("cell_type")
        .agg(F.expr(f"array({structs_sql}) AS rows"))
        .select("cell_type", F.inline("rows"))
    )
