"""Convert raw building rows to footprints, the rows with usable geometry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, NumericType, StringType, StructType

from parapet.functions import boxes, measures
from parapet.functions.measures import Measure, with_measures
from parapet.functions.values import finite_or_null
from parapet.sources.tables import ID_TYPES, SchemaError, require_columns

CELL_RESOLUTIONS = {"h3_r7": 7, "h3_r8": 8, "h3_r9": 9}
CELL_MEASURES = {
    name: measures.cell(resolution) for name, resolution in CELL_RESOLUTIONS.items()
}
CENTROID_MEASURES = {"lon": measures.LON, "lat": measures.LAT}
ENRICHMENT_MEASURES = {"centroid": measures.CENTROID, **CELL_MEASURES}


def with_primary_name(buildings: DataFrame) -> DataFrame:
    """Add ``primary_name``. Call this before computing measures so the scan can prune names in other languages."""
    return buildings.withColumn("primary_name", F.col("names.primary"))


def deduplicate(df: DataFrame, key: str = "id") -> DataFrame:
    """Deduplicate identical rows that share a key. Each task drops its local duplicates before the shuffle."""
    # Add string and binary columns to the key: Spark can hash them as keys, but as values they force a sort aggregate.
    var_length_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (StringType, BinaryType))
    ]
    return df.dropDuplicates([key, *var_length_columns])


def footprints(
    buildings: DataFrame, *columns: Column | str, **named_measures: Measure
) -> DataFrame:
    """Select the given columns and measures for every row with usable geometry, including duplicates."""
    projected = buildings.select(*columns, F.col("geometry").alias("_geometry"))
    measured = with_measures(
        projected, "_geometry", _usable=measures.IS_USABLE, **named_measures
    )
    return measured.where("_usable").drop("_geometry", "_usable")


def distinct_footprints(
    buildings: DataFrame, *columns: Column | str, **named_measures: Measure
) -> DataFrame:
    """Like ``footprints``, deduplicated by ``id``. Measures are computed first to avoid shuffling geometry."""
    return deduplicate(footprints(buildings, "id", *columns, **named_measures))


def distinct_shapes(
    buildings: DataFrame, *columns: str, **named_measures: Measure
) -> DataFrame:
    """Return one row per ``id`` with its ``geometry`` and exact ``box``, ready for a spatial join."""
    deduplicated = deduplicate(buildings.select("id", "geometry", *columns))
    return footprints(
        deduplicated, *deduplicated.columns, box=measures.BOX, **named_measures
    )


def enrich(buildings: DataFrame) -> DataFrame:
    """Add ``centroid`` and its cells ``h3_r7``, ``h3_r8`` and ``h3_r9``, preserving all rows and columns."""
    return with_measures(buildings, **ENRICHMENT_MEASURES)


def validate(buildings: DataFrame) -> DataFrame:
    """Return one row per ``id`` with its number of ``copies``, its geometry ``status`` and two warning flags."""
    require_columns(
        buildings, id=ID_TYPES, geometry=BinaryType, bbox=StructType, height=NumericType
    )
    if collisions := {"copies", "status", "bbox_missing", "bad_height"} & set(
        buildings.columns
    ):
        raise SchemaError(
            f"Rename the source columns that the verdict would replace: {', '.join(sorted(collisions))}"
        )
    row_structs = buildings.select("id", F.struct("*").alias("row"))
    deduplicated = row_structs.groupBy("id").agg(
        F.first("row").alias("row"), F.count("*").alias("copies")
    )
    warnings = {
        "bbox_missing": ~boxes.has_finite_bounds("bbox"),
        "bad_height": (finite_or_null("height") <= 0).eqNullSafe(True),
    }
    return with_measures(
        deduplicated.select("row.*", "copies"), status=measures.STATUS
    ).withColumns(warnings)
