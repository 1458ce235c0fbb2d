"""Tests for parsing, cleaning, splitting and upserting listings. The malformed strings are synthetic."""

from datetime import date

import pandas as pd
import pytest

from rentlens.columns import LISTING_COLUMNS, LOAD_COLUMNS
from rentlens.functions import parsing
from rentlens.operators.frames import create_local_df, project
from rentlens.plans.listings import (
    clean_listings_job,
    create_splits_job,
    records_from_exports,
)
from rentlens.plans.streams_sql import LATEST_LISTINGS
from rentlens.preparation.upsert import ADDRESS_KEY, initialize_table, upsert_batch
from tests.helpers import (
    column,
    collect_by_key,
    run_sql,
    make_input_df,
    to_pandas,
    write_tables,
)

PARSER_CASES = {
    parsing.parse_rent: {
        "$8.00 - 10.00 (Est.)": 9.0,
        " $11. ": 11.0,
        "$.35": 0.35,
        "$1-$2": 1.5,
        "Not Disclosed": None,
        "$5 Not Disclosed": None,
        "1-2-3": None,
        "5d": None,
        "$1,200.00": None,
        "-5": None,
        "1e3": None,
        "8 – 9": None,
        "٣": None,
        "9" * 400: None,
        "": None,
        None: None,
    },
    parsing.parse_feet: {
        "18'6\"": 18.5,
        " 20'0\" - 24'0\"": 20.0,
        "18'": None,
        "about 18'6\"": None,
        "18’6”": None,
    },
    parsing.parse_count: {
        " 3 ": 3.0,
        "-2": -2.0,
        "+4": 4.0,
        "2.5": 0.0,
        "2/10 tons": 0.0,
        None: 0.0,
    },
    parsing.parse_leading_count: {
        "2/10'0\"w": 2.0,
        " 12": 12.0,
        "None": None,
        "": None,
    },
    parsing.parse_expense: {
        "2024 Tax @ $1.25/sf; $9/sf": 1.25,
        "$1.2.3/sf $4/sf": None,
        "$./sf": None,
        "$2/SF": None,
    },
    parsing.parse_date: {
        "2020-02-29": date(2020, 2, 29),
        "2021-02-30": None,
        "2021-2-3": None,
        " 2021-02-03": None,
        "2021-02-03\n": None,
        "2021": None,
        "0000-01-01": None,
    },
}


@pytest.mark.parametrize("parser", PARSER_CASES, ids=lambda parser: parser.__name__)
def test_parsers(spark, parser):
    input_df = create_local_df(
        spark, enumerate(PARSER_CASES[parser]), "id int, text string"
    )
    assert column(project(input_df, "id", value=parser("text")), "value") == list(
        PARSER_CASES[parser].values()
    )


def test_cleaning_warns_on_missing_columns_and_overwrites_table(
    spark, tmp_path, output, caplog
):
    exports_df = make_input_df(
        spark, "listing_exports", [{"rent": "$5"}, {"rent": "ask"}]
    ).drop("zoning")
    exports_df.write.parquet(str(tmp_path / "listing_exports.parquet"))
    for _ in range(2):
        cleaned_df = clean_listings_job(spark, str(tmp_path), output.folder)
    assert column(cleaned_df, "rent") == [5.0, None]
    assert "zoning" in caplog.text
    assert output.table("clean_listings").read().columns == [
        *LOAD_COLUMNS,
        *LISTING_COLUMNS,
    ]
    summary = output.read_json("clean_listings_summary")
    assert summary["rows"] == 2
    assert {"name": "rent", "type": "double", "non_null": 1} in summary["columns"]


def test_splits_job(spark, data_dir, output):
    listings = to_pandas(create_splits_job(spark, data_dir, output.folder))
    assert listings["row_id"].tolist() == sorted(
        run_sql(LATEST_LISTINGS, data_dir)["row_id"].to_pylist()
    )
    counts = pd.crosstab(listings["market_name"], listings["split"])
    assert counts.to_numpy().sum() == len(listings)
    assert (
        counts[["val", "test"]]
        .sub(counts.sum(axis=1) / 5, axis=0)
        .abs()
        .to_numpy()
        .max()
        < 1
    )
    assert output.read_json("split_summary")["dropped_columns"]["country"] == "constant"
    assert "country" not in output.table("splits").read().columns


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_upsert_is_independent_of_batch_order(spark, output, order):
    def make_export_row(row_id, address, sale_date, rent="9"):
        return {
            "row_id": row_id,
            "property_address": address,
            "last_sale_date": sale_date,
            "rent": rent,
        }

    existing_records = [
        {"property_address": "tie", "last_sale_date": date(2020, 1, 1), "rent": 1.0},
        {"property_address": "undated", "rent": 1.0},
        {"property_address": "stale", "rent": 1.0},
    ]
    batches = [
        [
            make_export_row(5, "tie", "2020-01-01"),
            make_export_row(6, "stale", "2019-01-01"),
            make_export_row(7, "new", None),
            make_export_row(8, None, None),
        ],
        [
            make_export_row(1, "undated", None),
            make_export_row(2, "stale", "2021-01-01"),
            make_export_row(3, "new", "junk"),
            make_export_row(4, "x", None, "ask"),
        ],
    ]
    table = output.table("current", ADDRESS_KEY)
    initialize_table(table, make_input_df(spark, "property_records", existing_records))
    for batch_index in order:
        upsert_batch(
            table, make_input_df(spark, "listing_exports", batches[batch_index])
        )
    assert {
        address: (row["row_id"], row["outcome"])
        for address, row in collect_by_key(table.read(), "property_address").items()
    } == {
        "tie": (None, "kept"),
        "undated": (None, "kept"),
        "stale": (2, "updated"),
        "new": (3, "inserted"),
    }


def test_records_preserve_raw_categories_seen_at_scoring_time(spark, tmp_path):
    categories = {
        "heating": None,
        "zoning": "rare",
        "property_type": "Flex",
        "market_name": None,
    }
    input_dir = write_tables(
        spark,
        tmp_path,
        listing_exports=[categories | {"rent": "$5", "property_address": "1 Elm St"}],
    )
    (record,) = records_from_exports(spark, input_dir).collect()
    assert ({name: record[name] for name in categories}, record.rent) == (categories, 5)
