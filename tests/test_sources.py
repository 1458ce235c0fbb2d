"""Tests for readers, stored tables and reports. The malformed files and edge-case strings are synthetic."""

import csv
import json
import re
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import PySparkException

from rentlens.features.encoding import TargetEncoding
from rentlens.features.pipeline import FeaturePipeline
from rentlens.features.temporal import Temporal
from rentlens.operators.frames import collect_as_dicts, create_local_df, project
from rentlens.sources import stored_table
from rentlens.sources.export_folder import read_export_folder
from rentlens.sources.reports import CSV_OPTIONS
from rentlens.sources.saved_state import load_state, save_state
from rentlens.sources.tables import replace_non_finite_with_null
from rentlens.sources.uploads import UPLOAD_TEMPLATE, audit_uploads, parse_uploads
from rentlens.storage import write_text
from tests.helpers import column, collect_by_key, make_input_df

REQUIRED_HEADER = "Market Name,Secondary Type,RBA,Year Built"


def test_export_columns_are_matched_by_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,name,size\n1," x ",2.5\n2,"",\n')
    (tmp_path / "b.csv").write_bytes(
        '\ufeffname,extra,id\r\n"a,""b""",z,3\r\n,z,4\r\n'.encode()
    )
    (tmp_path / "header only.csv").write_text("size,id\n")
    (tmp_path / "notes.txt").write_text("id\n98\n")
    (tmp_path / "year=2020").mkdir()
    (tmp_path / "year=2020" / "old.csv").write_text("id\n99\n")
    exports_df = read_export_folder(
        spark, str(tmp_path), {"id": "int", "name": "string", "size": "double"}
    )
    assert sorted(map(tuple, exports_df.collect())) == [
        (1, " x ", 2.5),
        (2, "", None),
        (3, 'a,"b"', None),
        (4, None, None),
    ]


def test_vendor_headers_map_to_schema_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "Rent/SF/Yr,Number Of Stories,Market Name,RBA,Owner Fax\n$9.50,2,A,1000,none\n"
    )
    row = read_export_folder(spark, str(tmp_path)).first()
    assert (row.rent, row.stories, row.market_name, row.rba, row.zoning) == (
        "$9.50",
        2,
        "A",
        1000,
        None,
    )


def test_reads_export_with_hundreds_of_unknown_columns(spark, tmp_path):
    (tmp_path / "narrow.csv").write_text("RBA\n1\n")
    (tmp_path / "wide.csv").write_text(
        "".join(f"Extra {n}," for n in range(271)) + "RBA\n" + "x," * 271 + "2\n"
    )
    assert sorted(
        row.rba for row in read_export_folder(spark, str(tmp_path)).collect()
    ) == [1, 2]


def test_export_csv_round_trip(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        "\t lead",
        '"',
        '""',
        'a "b", c',
        "\\",
        '\\"',
        "one\ntwo",
        "one\r\ntwo",
        "#x",
        "007",
        "倉庫",
        "x" * 30_000,
    ]
    exported_at = datetime(2025, 3, 1, 12, 0, 0, 123456, UTC)
    exports_df = make_input_df(
        spark,
        "listing_exports",
        [
            {"amenities": t, "zip": t, "exported_at": exported_at, "rba": 0.1 + 0.2}
            for t in texts
        ],
    )
    exports_df.write.options(
        **CSV_OPTIONS, timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSSXXX"
    ).csv(str(tmp_path / "files"))
    assert collect_by_key(
        read_export_folder(spark, str(tmp_path / "files")), "row_id"
    ) == collect_by_key(exports_df, "row_id")


def test_export_read_fails_on_type_mismatch(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id\nseven\n")
    with pytest.raises(PySparkException):
        read_export_folder(spark, str(tmp_path), {"id": "int"}).collect()


def test_nan_and_infinities_become_null(spark):
    df = create_local_df(
        spark,
        enumerate([1.0, float("nan"), float("inf"), float("-inf")]),
        "id int, x double",
    )
    assert column(replace_non_finite_with_null(df), "x") == [1.0, None, None, None]


def test_upload_parsing_preserves_whitespace_and_quotes(spark):
    csv_text = '\ufeff\r\n"RBA",Market Name,RBA\r\n\r\n 5," a, ""b"" ",9\r\n-.5\r\n1e3,x,1,extra'
    parsed_df = parse_uploads(
        make_input_df(spark, "batch_uploads", [{"csv_text": csv_text}])
    )
    assert sorted(
        map(
            tuple,
            project(parsed_df, "line_no", "rba", "market_name", "is_ragged").collect(),
        )
    ) == [
        (1, None, ' a, "b" ', False),
        (2, -0.5, None, True),
        (3, None, "x", True),
    ]


def test_upload_audit(spark):
    cases = {
        None: (0, 4, 0, 0, "missing_columns,empty", "", False),
        "": (0, 4, 0, 0, "missing_columns,empty", "", False),
        UPLOAD_TEMPLATE: (0, 0, 0, 0, "empty", "", False),
        f"{REQUIRED_HEADER}\nA,B,big,19x0\nA,,1": (
            2,
            0,
            2,
            2,
            "non_numeric",
            "missing_values",
            False,
        ),
        "Market Name,RBA\n,5": (1, 2, 0, 1, "missing_columns", "", False),
        REQUIRED_HEADER + "\nA,B,1,2" * 500: (500, 0, 0, 0, "", "", True),
        REQUIRED_HEADER
        + "\nA,B,1," * 501: (501, 0, 0, 501, "", "large,missing_values", True),
    }
    audit_df = audit_uploads(
        make_input_df(
            spark, "batch_uploads", [{"csv_text": csv_text} for csv_text in cases]
        )
    )
    assert [tuple(row)[1:] for row in sorted(audit_df.collect())] == list(
        cases.values()
    )


def test_failed_write_preserves_previous_table_version(spark, output):
    table = output.table("numbers")
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            project(spark.range(9), id="IF(id < 8, id, raise_error('stopped'))")
        )
    assert column(table.read(), "id") == [0, 1, 2]
    assert column(table.replace(spark.range(1)), "id") == [0]


def test_keyed_tables_upsert_compact_and_skip_replayed_batches(
    spark, output, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_UPSERT_PARTS", 2)
    table = output.table("latest", ["name"])
    batches = [
        (0, [("a", 1), (None, 1)]),
        (1, [(None, 2)]),
        (2, [("b", 3)]),
        (2, [("b", 99)]),
        (3, [("a", 4)]),
    ]
    for batch_id, rows in batches:
        table.add(create_local_df(spark, rows, "name string, value int"), batch_id)
    assert {
        name: row["value"] for name, row in collect_by_key(table.read(), "name").items()
    } == {"a": 4, None: 2, "b": 3}


def test_reports_retain_history_and_read_latest_version(spark, output, tmp_path):
    for version in (1, 2):
        output.write_json("summary", number=version)
        output.write_csv("rows", spark.range(version))
    (tmp_path / "output" / "rows" / "99999999_unfinished").mkdir()
    assert output.read_json("summary")["number"] == 2
    assert output.read_csv("rows").count() == 2
    assert len(list((tmp_path / "output" / "summary").glob("*.json"))) == 2
    with pytest.raises(FileExistsError):
        write_text(spark, output.newest("summary"), "{}")


def test_saved_state_round_trip(spark, tmp_path):
    labels_df = create_local_df(
        spark,
        [("zoning", "I-1", 2, 9.5)],
        "column_name string, label string, frequency int, mean double",
    )
    save_state(
        spark,
        FeaturePipeline(
            [Temporal(date(2020, 2, 29)), TargetEncoding(["zoning"], None, labels_df)]
        ),
        str(tmp_path),
    )
    temporal, encoding = load_state(spark, str(tmp_path)).steps
    assert temporal == Temporal(date(2020, 2, 29))
    assert (
        encoding.columns,
        encoding.overall_mean,
        collect_as_dicts(encoding.labels),
    ) == (["zoning"], None, collect_as_dicts(labels_df))


def test_load_state_rejects_unknown_types(spark, tmp_path):
    (tmp_path / "state.json").write_text(
        json.dumps({"type": "pathlib:Path", "fields": {}})
    )
    with pytest.raises(ValueError, match="unknown type"):
        load_state(spark, str(tmp_path))


def test_appended_parts_are_compacted_by_generation(spark, output, monkeypatch):
    monkeypatch.setattr("rentlens.sources.stored_table.APPENDS_PER_MERGE", 2)
    table = output.table("log")
    for batch_id in (*range(7), 6):
        table.add(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert column(table.read(), "id") == list(range(7))
    assert len({file.rsplit("/", 1)[0] for file in table.read().inputFiles()}) == 3
