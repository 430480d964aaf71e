"""Tests for shipping the package to executors that don't have it installed."""

from importlib import import_module

import pyarrow as pa
from pyspark.sql.functions import arrow_udf

from paysieve.sources import shipping


def test_shipped_package_is_importable_on_executors(spark, tmp_path, monkeypatch):
    package_dir = tmp_path / "made_up_package"
    package_dir.mkdir()
    (package_dir / "__init__.py").write_text("ANSWER = 42")
    monkeypatch.setattr(shipping, "_PACKAGE", package_dir)
    monkeypatch.setattr(shipping, "_served_applications", set())
    shipping.ship_package(spark)

    @arrow_udf("long")
    def answer(batch: pa.Array) -> pa.Array:
        return pa.repeat(import_module("made_up_package").ANSWER, len(batch))

    assert spark.range(1).select(answer("id")).collect() == [(42,)]
