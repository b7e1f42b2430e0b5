"""Tests for CSV ingestion and export. The malformed lines are synthetic."""

import csv
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from ratewright.jobs.load import load_files, quarantine_table_name
from ratewright.plans.builds import csv_ingest
from ratewright.sources import csv_files
from ratewright.sources.archive import split_by_arrival, write_csv_files
from ratewright.sources.csv_files import (
    accepted_lines,
    export_csv,
    read_delivery,
    rejected_lines,
)
from ratewright.sources.schemas import RAW_CLAIMS, RAW_POLICIES
from ratewright.sources.tables import read_table, create_small_table
from tests.compare import assert_same_rows, run_reference_sql, collect_rows, settings
from tests.samples import policy, table

VALID_LINES = {
    "1,2.5": (1, 2.5),
    "5.03e+07,1e2": (50_300_000, 100.0),
    "9007199254740993.0,-.5": (9_007_199_254_740_993, -0.5),
    "9223372036854775807,+7.": (2**63 - 1, 7.0),
    '"8","NA"': (8, None),
    'NA,""': (None, None),
    ",": (None, None),
    "1e+0005,25e-00001": (100_000, 2.5),
    "0.0e-999999999,1e-999999999": (0, 0.0),
    "3" + " " * 21_000 + ",4": (3, 4.0),
}
MALFORMED_LINES = {
    "1": "field_count",
    "1,2,": "field_count",
    "1,2,checked": "field_count",
    "   ": "field_count",
    "," * 21_000: "field_count",
    '1,"' + '","' * 21_000: "field_count",
    '1,"a"b' + "," * 21_000 + '"': "field_count",
    "1e-999999999,2": "unreadable_idpol",
    "1e999999999,2": "unreadable_idpol",
    '1,"2,5"': "unreadable_claimamount",
    "1,tbc": "unreadable_claimamount",
    "1,NaN": "unreadable_claimamount",
    "1,2d": "unreadable_claimamount",
    "1,1e999": "unreadable_claimamount",
    "1.5,2": "unreadable_idpol",
    "1e-30,2": "unreadable_idpol",
    "9223372036854775808,2": "unreadable_idpol",
    "na,2": "unreadable_idpol",
    "#1,2": "unreadable_idpol",
    "1\u2028,2": "unreadable_idpol",
    "idpol,claimamount": "header",
}


def write(path: Path, *lines: str, ending: str = "\n") -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes("".join(line + ending for line in lines).encode())
    return str(path.parent)


def test_lines_are_parsed_or_rejected_with_reason(spark, tmp_path):
    input_dir = write(
        tmp_path / "in" / "a.csv",
        "idpol,claimamount",
        *VALID_LINES,
        "",
        *MALFORMED_LINES,
    )
    delivery = read_delivery(spark, input_dir, RAW_CLAIMS)
    assert_same_rows(accepted_lines(delivery), VALID_LINES.values())
    assert_same_rows(rejected_lines(delivery).drop("file"), MALFORMED_LINES.items())


@pytest.mark.parametrize("max_broadcast_headers", [100, 0])
def test_each_file_is_parsed_with_its_own_header(
    spark, tmp_path, max_broadcast_headers
):
    input_dir = tmp_path / "in"
    write(
        input_dir / "windows.csv", '\ufeff"ClaimAmount","IDpol"', "10,1", ending="\r\n"
    )
    write(input_dir / "plain.csv", "IDPOL,CLAIMAMOUNT", "2,20")
    write(input_dir / "padded.csv", "idpol" + " " * 30_000 + ",claimamount", "6,60")
    write(input_dir / "commas.csv", "idpol" + "," * 21_000, "7,70")
    write(input_dir / "empty.csv")
    write(input_dir / "twice.csv", "idpol,idpol", "3,3")
    write(input_dir / "wide.csv", "idpol,claimamount,note", "4,40")
    write(input_dir / "late.csv", "5,50", "idpol,claimamount")
    delivery = read_delivery(spark, str(input_dir), RAW_CLAIMS, max_broadcast_headers)
    assert_same_rows(accepted_lines(delivery), [(1, 10.0), (2, 20.0), (6, 60.0)])
    rejected = {
        (Path(file).stem, reason)
        for file, _, reason in collect_rows(rejected_lines(delivery))
    }
    assert rejected == {
        (name, "bad_header") for name in ("twice", "wide", "late", "commas")
    }


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_special_characters_round_trip_across_input_splits(spark, tmp_path, quoting):
    rng = random.Random(5)

    def random_text() -> str:
        return "".join(rng.choices(" ,\"\\#\té'x", k=rng.randrange(1, 6)))

    rows = [
        policy(n, vehbrand=random_text(), area=random_text(), region=random_text())
        for n in range(1500)
    ]
    rows.append(policy(-1, region='a "long" note, ' * 21_000))
    with open(tmp_path / "policies.csv", "w", newline="", encoding="utf-8") as file:
        column_reversed_rows = (row[::-1] for row in [RAW_POLICIES.names, *rows])
        csv.writer(file, quoting=quoting).writerows(column_reversed_rows)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        delivery = read_delivery(spark, str(tmp_path / "policies.csv"), RAW_POLICIES)
        assert_same_rows(accepted_lines(delivery), rows)
        assert rejected_lines(delivery).isEmpty()


def test_only_unusual_number_formats_use_slow_path(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "_whole_number", lambda text: lit(99).cast("long"))
    lines = ("1,1", "-2.0,2", "NA,3", "4e0,4", "5.5,5")
    input_dir = write(tmp_path / "in" / "a.csv", "idpol,claimamount", *lines)
    expected = [(1, 1.0), (-2, 2.0), (None, 3.0), (99, 4.0), (99, 5.0)]
    assert_same_rows(
        accepted_lines(read_delivery(spark, input_dir, RAW_CLAIMS)), expected
    )


def test_rejects_number_that_overflows_column_type(spark, tmp_path):
    lines = (
        ",".join(map(str, policy(1, density=density))) for density in (2**31 - 1, 2**31)
    )
    input_dir = write(tmp_path / "in" / "a.csv", ",".join(RAW_POLICIES.names), *lines)
    delivery = read_delivery(spark, input_dir, RAW_POLICIES)
    assert collect_rows(accepted_lines(delivery)) == [policy(1, density=2**31 - 1)]
    assert collect_rows(rejected_lines(delivery).select("reason")) == [
        ("unreadable_density",)
    ]


def test_load_files_is_idempotent(warehouse, tmp_path):
    input_dir = write(
        tmp_path / "in" / "a.csv", "idpol,claimamount", "1,5", "1,5", "broken"
    )
    for _ in range(2):
        load_files(warehouse, "raw_claims", input_dir)
    assert collect_rows(warehouse.read("raw_claims")) == [(1, 5.0), (1, 5.0)]
    assert warehouse.read(quarantine_table_name("raw_claims")).count() == 1


def test_ingest_counts_reconcile_with_source_lines(spark, hostile_book):
    counts_pdf = (
        csv_ingest(spark, hostile_book).toPandas().set_index(["table_name", "outcome"])
    )
    for table_name, kind in (("raw_policies", "policy"), ("raw_claims", "claim")):
        lines_df = read_table(spark, hostile_book, f"{kind}_file_lines")
        outcome_counts = counts_pdf.line_count[table_name]
        valid_header_count = 2
        assert (
            outcome_counts.sum() + valid_header_count
            == lines_df.where("line_text != ''").count()
        )
        assert outcome_counts["loaded"] == len(
            run_reference_sql(hostile_book, f"load_{kind}_files")
        )


def test_large_file_is_split_into_part_files_with_headers(spark, tmp_path):
    header = "idpol,claimamount"
    lines = [*((9, n, f"line {n}") for n in range(25, 3, -1)), (9, 3, header)]
    archive_df = table(spark, "claim_file_lines", lines)
    write_csv_files(
        archive_df, str(tmp_path / "out"), RAW_CLAIMS.names, lines_per_file=10
    )
    parts = [
        path.read_text().splitlines()
        for path in sorted(tmp_path.glob("out/*/*/part-*"))
    ]
    assert [part[0] for part in parts] == [header] * 3
    assert [line for part in parts for line in part[1:]] == [
        f"line {n}" for n in range(4, 26)
    ]


@pytest.mark.parametrize("lines_per_file", [10, 100])
def test_quarantine_is_independent_of_part_file_size(spark, tmp_path, lines_per_file):
    line_texts = [
        "no,header",
        *(f"{n},1" if n % 10 else "idpol,claimamount" for n in range(1, 30)),
    ]
    archive_df = table(
        spark, "claim_file_lines", [(1, *line) for line in enumerate(line_texts)]
    )
    write_csv_files(archive_df, str(tmp_path / "out"), RAW_CLAIMS.names, lines_per_file)
    rejected_df = rejected_lines(
        read_delivery(spark, str(tmp_path / "out"), RAW_CLAIMS)
    )
    assert_same_rows(
        rejected_df.drop("file"), [(text, "bad_header") for text in line_texts]
    )


@pytest.mark.parametrize("batches", [1, 3, 12])
def test_arrival_batches_contain_every_record_once_in_order(
    spark, hostile_book, batches
):
    feed_df = read_table(spark, hostile_book, "policy_feed").select(
        "delivered_on", "record_id"
    )
    rows_by_batch = [
        sorted(collect_rows(df))
        for df in split_by_arrival(feed_df, "delivered_on", batches)
    ]
    assert [row for rows in rows_by_batch for row in rows] == sorted(
        collect_rows(feed_df)
    )


def test_export_overwrites_target_with_single_sorted_file(spark, tmp_path):
    path = tmp_path / "exports" / "report.csv"
    schema = "band string, losses double"
    export_csv(create_small_table(spark, [], schema), str(path), ["band"])
    assert path.read_text() == "band,losses\n"

    rows = [('b, "quoted"', 0.0001), (" a ", 123_456_789_012.0)]
    assert_same_rows(
        export_csv(create_small_table(spark, rows, schema), str(path), ["band"]), rows
    )
    assert (
        path.read_text() == 'band,losses\n a ,123456789012.0\n"b, ""quoted""",0.0001\n'
    )
    assert [entry.name for entry in path.parent.glob("[!.]*")] == ["report.csv"]
