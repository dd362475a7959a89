"""Compact a store's small enriched files into fewer, larger files sorted by H3 cell.

    <root>/compacted/<generation>/city_key=port_averil/file_no=1/
    <root>/compacted/<generation>/_index/cells/

Each run writes a new generation and switches the store to it as the final step, so existing data
stays readable and an interrupted run is safe to retry.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parapet.cities.config import City
from parapet.cities.store import CityStore, Layer
from parapet.session import checkpoint_observing
from parapet.sources.geoparquet import write_geoparquet
from parapet.sources.tables import write_parquet

ROWS_PER_FILE = 1_000_000
CELL_INDEX_PATH = "_index/cells"


def plan_files(rows: DataFrame, rows_per_file: int) -> DataFrame:
    """Compute ``row_count`` and assign a ``file_no`` per ``city_key`` and ``h3_r7``. A cell never spans files.

    The windows run over per-cell aggregates, so their size is bounded by the city's extent, not its row count. An
    undersized last file is merged into the previous one, so any two consecutive files total over ``rows_per_file``.
    """
    cell_counts = rows.groupBy("city_key", "h3_r7").agg(F.count("*").alias("row_count"))
    city_window = Window.partitionBy("city_key")
    row_offset = F.sum("row_count").over(
        city_window.orderBy(F.asc_nulls_last("h3_r7"))
    ) - F.col("row_count")
    max_bucket = F.greatest(
        F.floor(F.sum("row_count").over(city_window) / rows_per_file) - 1, F.lit(0)
    )
    bucketed_df = cell_counts.withColumn(
        "lot", F.least(F.floor(row_offset / rows_per_file), max_bucket)
    )
    return bucketed_df.withColumn(
        "file_no", F.dense_rank().over(city_window.orderBy("lot"))
    ).drop("lot")


def compact(store: CityStore, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Compact an already enriched store and return the data read back, including ``city_key`` and ``file_no``."""
    latest_generation = max(
        (store.generation(city) or "0" for city in store.cities), default="0"
    )
    generation = (
        f"{int(latest_generation.partition('-')[0]) + 1:06d}-{uuid.uuid4().hex}"
    )
    folder = store.generation_folder(generation)
    enriched_df = store.scan(Layer.ENRICHED, store.cities)
    file_plan, metrics = checkpoint_observing(
        plan_files(enriched_df, rows_per_file), filled=F.collect_set("city_key")
    )
    join_key = F.struct("city_key", "h3_r7").alias("_cell")
    assigned_df = (
        enriched_df.select("*", join_key)
        .join(file_plan.select(join_key, "file_no"), "_cell")
        .drop("_cell")
    )
    partition_cols = ["city_key", "file_no"]
    sort_cols = [F.asc_nulls_last("h3_r7"), "h3_r9"]
    write_geoparquet(
        assigned_df.repartition(*partition_cols),
        folder,
        partition_by=partition_cols,
        order_by=sort_cols,
    )
    index_df = file_plan.groupBy(*partition_cols).agg(
        F.min("h3_r7").alias("first_cell"),
        F.max("h3_r7").alias("last_cell"),
        F.bool_or(F.col("h3_r7").isNull()).alias("has_unlocated"),
        F.sum("row_count").alias("row_count"),
    )
    write_parquet(index_df, f"{folder}/{CELL_INDEX_PATH}")
    store.switch_to(
        generation, [city for city in store.cities if city.key in metrics["filled"]]
    )
    return store.spark.read.schema(assigned_df.schema).parquet(folder)


def read_cells(store: CityStore, city: City, cells: Sequence[int]) -> DataFrame:
    """Read a city's rows in the given resolution-7 cells, using the cell index to prune files if it is compacted."""
    if not (generation := store.generation(city)):
        return store.read(Layer.ENRICHED, city).where(F.col("h3_r7").isin(*cells))
    spark = store.spark
    folder = store.generation_folder(generation)
    in_city = F.col("city_key") == city.key
    in_range = F.exists(
        F.lit(list(cells)),
        lambda cell: cell.between(F.col("first_cell"), F.col("last_cell")),
    )
    file_numbers = [
        row.file_no
        for row in spark.read.parquet(f"{folder}/{CELL_INDEX_PATH}")
        .where(in_city & in_range)
        .collect()
    ]
    pruned_df = spark.read.parquet(folder).where(
        in_city & F.col("file_no").isin(file_numbers)
    )
    return pruned_df.where(F.col("h3_r7").isin(*cells)).drop("city_key", "file_no")
