"""Tests for the command-line interface."""

from rentlens.cli import main
from rentlens.session import AS_OF_SETTING
from tests.helpers import column, to_pandas, write_tables


def test_command_writes_result_to_parquet(spark, data_dir, tmp_path):
    result_path = str(tmp_path / "result")
    assert (
        main(
            [
                "opportunity_shortlist",
                data_dir,
                "--screen",
                '{"category": "Avoid"}',
                "--result",
                result_path,
            ]
        )
        == 0
    )
    assert to_pandas(spark.read.parquet(result_path))["score"].between(-20, -10).all()


def test_building_age_uses_as_of_date(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, property_records=[{"year_built": 2000}])
    result_path = str(tmp_path / "result")
    try:
        main(
            [
                "temporal_features",
                data_dir,
                "--as-of",
                "2031-06-01",
                "--result",
                result_path,
            ]
        )
    finally:
        spark.conf.unset(AS_OF_SETTING)
    assert column(spark.read.parquet(result_path), "building_age") == [31]
