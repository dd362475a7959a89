"""Size estimates for deciding whether a DataFrame can be broadcast."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from parapet.functions.names import quoted


def broadcast_limit(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row in bytes."""

    def size_expr(path: str, dtype: DataType) -> str:
        if isinstance(dtype, StructType):
            return " + ".join(
                [
                    "8",
                    *(
                        size_expr(f"{path}.{quoted(field.name)}", field.dataType)
                        for field in dtype
                    ),
                ]
            )
        if isinstance(dtype, (ArrayType, MapType)):
            return size_expr(f"to_json({path})", StringType())
        return (
            f"8 + nvl(octet_length({path}), 0)"
            if isinstance(dtype, (StringType, BinaryType))
            else "8"
        )

    return F.expr(
        " + ".join(
            [
                "16L",
                *(size_expr(quoted(field.name), field.dataType) for field in df.schema),
            ]
        )
    )
