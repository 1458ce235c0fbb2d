"""Serialization of fitted state: small values go into one JSON file, and DataFrames into Parquet folders beside it."""

import importlib
from dataclasses import fields, is_dataclass
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rentlens.session import run_concurrently
from rentlens.storage import read_json, write_json

_PACKAGE = __name__.split(".")[0]


def save_state(spark: SparkSession, state: Any, folder: str) -> None:
    """Serialize one of this package's dataclasses to a new ``folder``. The JSON file is written last."""
    tables: list[DataFrame] = []

    def encode(value: Any) -> Any:
        if isinstance(value, DataFrame):
            tables.append(value)
            return {"table": len(tables) - 1, "schema": value.schema.jsonValue()}
        if is_dataclass(value):
            encoded_fields = {
                field.name: encode(getattr(value, field.name))
                for field in fields(value)
            }
            return {
                "type": f"{type(value).__module__}:{type(value).__name__}",
                "fields": encoded_fields,
            }
        if isinstance(value, dict):
            return {"entries": {key: encode(item) for key, item in value.items()}}
        if isinstance(value, list | tuple):
            return [encode(item) for item in value]
        return {"date": value.isoformat()} if isinstance(value, date) else value

    document = encode(state)
    writers = (table.write.option("compression", "zstd") for table in tables)
    run_concurrently(
        spark,
        *(
            partial(writer.parquet, f"{folder}/table-{i}")
            for i, writer in enumerate(writers)
        ),
    )
    write_json(spark, f"{folder}/state.json", document)


def load_state(spark: SparkSession, folder: str) -> Any:
    """Deserialize state written by ``save_state``. Only dataclasses from this package can be instantiated."""

    def decode(value: Any) -> Any:
        match value:
            case {"table": table_index, "schema": schema}:
                return spark.read.schema(StructType.fromJson(schema)).parquet(
                    f"{folder}/table-{table_index}"
                )
            case {"type": type_name, "fields": encoded_fields}:
                return _resolve_package_dataclass(type_name)(
                    **{key: decode(item) for key, item in encoded_fields.items()}
                )
            case {"entries": entries}:
                return {key: decode(item) for key, item in entries.items()}
            case {"date": iso_date}:
                return date.fromisoformat(iso_date)
            case list():
                return [decode(item) for item in value]
        return value

    return decode(read_json(spark, f"{folder}/state.json"))


def _resolve_package_dataclass(type_name: str) -> type:
    module_name, _, class_name = type_name.partition(":")
    cls = (
        getattr(importlib.import_module(module_name), class_name)
        if module_name.startswith(f"{_PACKAGE}.")
        else None
    )
    if not is_dataclass(cls):
        raise ValueError(f"Saved state names an unknown type: {type_name}")
    return cls
