"""Spark session helpers: configuration, shared storage, checkpointing and package distribution to executors."""

import io
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import batched
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parapet.sources import folders

# Jobs apply these defaults unless the session already sets them.
JOB_DEFAULTS = {
    # Split the skewed partition of a hot tile even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
RECOMMENDED_SETTINGS = JOB_DEFAULTS | {
    # Footprint rows are small but spatial predicates are expensive, so preserve parallelism for small shuffles.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
BATCH_ROWS = 10_000

_prepared_sessions = weakref.WeakSet()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also accept externally created sessions."""
    builder = SparkSession.builder.appName("parapet").config(
        map=RECOMMENDED_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, configured by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="parapet-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, for jobs with no explicit output path."""
    return f"{shared_folder(spark)}/parapet-{label}-{uuid.uuid4().hex}"


def prepare_session(spark: SparkSession) -> None:
    """Apply ``JOB_DEFAULTS`` once per session, and distribute this package to the executors once per application."""
    if spark not in _prepared_sessions:
        for key, value in JOB_DEFAULTS.items():
            spark.conf.set(key, spark.conf.get(key, value))
        if spark.sparkContext not in _prepared_sessions:
            _distribute_package(spark)
        _prepared_sessions.update([spark, spark.sparkContext])


def _distribute_package(spark: SparkSession) -> None:
    package_dir = Path(__file__).parent
    if (
        not package_dir.is_dir()
    ):  # Imported from an archive, which Spark already distributes.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    uri = folders.write_bytes(
        spark, f"{new_work_folder(spark, 'code')}.zip", buffer.getvalue()
    )
    spark.sparkContext.addPyFile(uri)


@contextmanager
def temporary_defaults(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Apply ``defaults`` to any unset config keys for the duration of the ``with`` block."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_observing(df: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` and collect aggregate metrics in the same pass."""
    observation = Observation()
    observed = df.observe(
        observation, *(column.alias(name) for name, column in aggregates.items())
    )
    return checkpoint(observed), observation.get


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple | dict], schema: str
) -> DataFrame:
    """Create a small DataFrame of configuration or report rows whose size is known to the query planner."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    if not records:
        return spark.range(0).selectExpr(
            *(
                f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in struct
            )
        )
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_batched_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str, lot_rows: int = BATCH_ROWS
) -> DataFrame:
    """Create a DataFrame from an iterable in batches of ``lot_rows``, checkpointing each full batch immediately."""
    df = create_small_df(spark, [], schema)
    for batch in batched(rows, lot_rows):
        batch_df = create_small_df(spark, batch, schema)
        df = df.union(checkpoint(batch_df) if len(batch) == lot_rows else batch_df)
    return df
