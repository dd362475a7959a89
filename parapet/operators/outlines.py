"""Validation and repair of a second footprint layer, digitised from imagery in mixed coordinate systems."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parapet.functions.arrow import with_struct_fields
from parapet.functions.outlines import convert_and_check, convert_and_mend, epsg_code


def check_outlines(outlines: DataFrame) -> DataFrame:
    """Validate outlines, adding ``epsg``, ``converted`` and ``status``.

    ``status`` is 'bad_crs', 'unusable', 'invalid' or 'accepted'. ``converted`` is the geometry
    reprojected to lon/lat, and is null unless the outline is accepted.
    """
    checked = with_struct_fields(
        outlines.withColumn("epsg", epsg_code("crs")),
        convert_and_check("geometry", "epsg"),
    )
    status = (
        F.when(F.col("epsg").isNull(), "bad_crs")
        .when(F.col("converted").isNull(), "unusable")
        .when(~F.col("is_valid"), "invalid")
        .otherwise("accepted")
    )
    converted = F.when(F.col("is_valid"), F.col("converted"))
    return checked.withColumns({"status": status, "converted": converted}).drop(
        "is_valid"
    )


def accepted(checked: DataFrame) -> DataFrame:
    """Return the rows accepted by ``check_outlines``, with their ``geometry`` in lon/lat."""
    rows = checked.where(F.col("status") == "accepted")
    return rows.withColumns(
        {"geometry": F.col("converted"), "crs": F.lit("EPSG:4326")}
    ).drop("converted", "status")


def repair_outlines(outlines: DataFrame) -> DataFrame:
    """Replace ``geometry`` with a valid lon/lat geometry, or null, and record the outcome in ``repair``.

    'none' was already valid, 'closed' only lacked closing vertices, and 'rebuilt' was reconstructed from the
    area its rings enclose: a self-intersecting bow tie is split into two polygons, and a hole outside its
    shell becomes a separate part. 'bad_crs' and 'beyond_repair' have a null geometry.
    """
    repaired = with_struct_fields(
        outlines, convert_and_mend("geometry", epsg_code("crs"))
    )
    failure_reason = F.when(epsg_code("crs").isNull(), "bad_crs").otherwise(
        "beyond_repair"
    )
    updates = {
        "geometry": F.col("mended"),
        "crs": F.lit("EPSG:4326"),
        "repair": F.coalesce("repair", failure_reason),
    }
    return repaired.withColumns(updates).drop("mended")
