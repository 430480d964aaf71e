"""Distribute this package to the executors so that Python UDFs can import it."""

import io
import zipfile
from importlib.util import find_spec
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf

from paysieve.sources import files
from paysieve.sources.workspace import create_scratch_folder

_PACKAGE = Path(__file__).parents[1]
_served_applications: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Ship the package to the executors through the shared directory, unless it is already installed on them."""
    app_id = spark.sparkContext.applicationId
    package_name = _PACKAGE.name
    if app_id in _served_applications:
        return

    @arrow_udf("boolean")
    def is_installed(batch: pa.Array) -> pa.Array:
        return pa.repeat(find_spec(package_name) is not None, len(batch))

    if not spark.range(1, numPartitions=1).select(is_installed("id")).first()[0]:
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in _PACKAGE.rglob("*.py"):
                archive.writestr(
                    module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
                )
        path = f"{create_scratch_folder(spark, 'code').path}/{package_name}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
    _served_applications.add(app_id)
