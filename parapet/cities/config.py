"""City configuration and assignment of building rows to cities."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parapet.functions import boxes, measures
from parapet.functions.boxes import Box
from parapet.functions.measures import Measure, with_measures
from parapet.functions.values import WHITESPACE_CHARS
from parapet.operators.zones import Rectangles, prune_by_bbox
from parapet.session import create_small_df

# Each city gets its own directory and view, so the city list is treated as configuration and must stay small.
MAX_CITIES = 10_000


def normalise_name(raw_name: str | None) -> str | None:
    return (raw_name or "").strip(WHITESPACE_CHARS).lower() or None


@dataclass(frozen=True)
class City:
    """A named geographic extent. A city without a valid extent matches no buildings.

    Raw and enriched data are stored under the store's root unless ``raw_path`` or ``enriched_path`` overrides that.
    """

    name: str
    extent: Box | None
    raw_path: str | None = None
    enriched_path: str | None = None

    @property
    def view_name(self) -> str:
        return "buildings_" + self.name.lower().replace(" ", "_")

    @property
    def cover_view_name(self) -> str:
        return "cover_" + self.view_name.removeprefix("buildings_")

    @property
    def key(self) -> str:
        """A unique, path-safe encoding of the city name."""
        escaped = re.sub(
            "[^a-z0-9 ]", lambda match: "-" + match[0].encode().hex("-"), self.name
        )
        return escaped.replace(" ", "_") or "-"


def parse_city_extents(cities: DataFrame) -> DataFrame:
    """Return ``city`` and its ``extent``, parsed from the ``bbox`` string column."""
    return cities.select("city", boxes.parse_extent("bbox").alias("extent"))


def load_city_configs(cities: DataFrame, max_cities: int = MAX_CITIES) -> list[City]:
    """Load cities from a config table, sorted by name. Raises ``ValueError`` if there are more than ``max_cities``."""
    rows = parse_city_extents(cities).orderBy("city").take(max_cities + 1)
    if len(rows) > max_cities:
        raise ValueError(
            f"There are more than {max_cities} cities; raise max_cities if that is meant"
        )
    return [City(row.city, row.extent and Box(*row.extent)) for row in rows]


def create_extents_df(spark: SparkSession, cities: Sequence[City]) -> DataFrame:
    """Create a DataFrame with the ``city_key`` and ``extent`` of each city."""
    rows = [(city.key, city.extent and city.extent._asdict()) for city in cities]
    return create_small_df(spark, rows, f"city_key string, extent {boxes.BOX_TYPE}")


def with_row_box(buildings: DataFrame, **extra_measures: Measure) -> DataFrame:
    """Add ``row_box``: the stored ``bbox`` if its bounds are finite, otherwise the bounds of the geometry if usable.

    Unless extra measures are requested, geometry is decoded only for rows without a stored bounding box.
    """
    has_bbox = boxes.has_finite_bounds("bbox")
    geometry = (
        F.col("geometry") if extra_measures else F.when(~has_bbox, F.col("geometry"))
    )
    measured_df = with_measures(
        buildings, geometry, row_box=measures.BOX, **extra_measures
    )
    return measured_df.withColumn(
        "row_box", F.when(has_bbox, _stored_box()).otherwise(F.col("row_box"))
    )


def assign_rows_to_cities(
    buildings: DataFrame, extents: DataFrame, **extra_measures: Measure
) -> DataFrame:
    """Join each row to every city whose ``extent`` overlaps or touches its bounding box. Geometries are not clipped.

    The remaining columns of ``extents`` are added to the output, replacing any source columns with the same names.
    """
    cities = Rectangles(extents.withColumnRenamed("extent", "_extent"), "_extent")
    candidates_df = with_row_box(
        prune_by_bbox(buildings.drop(*cities.table.columns), *cities.extents),
        **extra_measures,
    )
    return cities.join(candidates_df, "row_box").drop("row_box", "_extent")


def city_footprints(
    buildings: DataFrame, extents: DataFrame, **extra_measures: Measure
) -> DataFrame:
    """Return the rows from ``assign_rows_to_cities`` that have usable geometry."""
    return (
        assign_rows_to_cities(
            buildings, extents, _usable=measures.IS_USABLE, **extra_measures
        )
        .where("_usable")
        .drop("_usable")
    )


def _stored_box() -> Column:
    return boxes.box(*(F.col(f"bbox.{side}") for side in boxes.SIDES))
