"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import io
import tempfile
import uuid
import zipfile
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.filesystem import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    A session on one machine gets a temporary folder if it names none. On a cluster that would
    scatter files over the executors' disks, so there the setting is required.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tillbook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def unique_name(label: str) -> str:
    """Generate a unique name that is valid for directories, databases and tables."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{unique_name(label)}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory, truncating its lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize like ``checkpoint``, but as Parquet for column pruning and cheap counts."""
    spark = rows.sparkSession
    path = new_folder(spark, label)
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def distribute_library(spark: SparkSession) -> None:
    """Ship this package to the executors as a zip so they can import it without installing it."""
    label = f"{__package__}_code"
    if any(f"/{label}_" in path for path in spark.sparkContext.listFiles):
        return
    zip_buffer = io.BytesIO()
    folders = [(__package__, files(__package__))]
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for prefix, folder in folders:
            for entry in folder.iterdir():
                if entry.is_dir():
                    folders.append((f"{prefix}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
    location = Location(spark, f"{new_folder(spark, label)}.zip")
    location.write(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(location.uri())
