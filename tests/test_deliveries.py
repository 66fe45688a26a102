"""Tests for CSV ingestion: header validation, type parsing, quarantine, file reads and record table merges.

The malformed lines in these tests are synthetic.
"""

import random
import re
from fractions import Fraction

import pytest

from holdfast.plans import ingest, preparation
from holdfast.schema import RECORD, SchemaError
from holdfast.sources import deliveries
from holdfast.sources.csv_files import read_csv_files
from holdfast.sources.outputs import OutputFolder
from holdfast.sources.record_table import RecordTable
from holdfast.sources.versions import VersionedDataset
from tests.support import (
    HEADER_LINE,
    to_export_line_rows,
    collect_by_key,
    make_csv_line,
    make_input_df,
    make_subscriber,
    write_input,
)


def parse_csv_lines(spark, lines, header=HEADER_LINE):
    lines_df = make_input_df(
        spark, "export_lines", to_export_line_rows(1, [header, *lines])
    )
    return deliveries.parse_lines(lines_df).orderBy("line_no").collect()


def parse_exact_integer(text, bits):
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    value = Fraction(text)
    return (
        int(value)
        if value.denominator == 1 and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


@pytest.mark.parametrize(("column", "bits"), [("v2", 32), ("v4", 64)])
def test_integer_parsing_matches_exact_arithmetic(spark, column, bits):
    rng = random.Random(1)
    texts = [
        str(limit + offset)
        for limit in (2**31, -(2**31), 2**63, -(2**63))
        for offset in (-1, 0)
    ]
    texts += [f"{text}.0" for text in texts] + [
        "9007199254740993.0",
        "1." + "0" * 50 + "1",
        "0e999",
        "1e-30",
    ]
    texts += [
        "1" + "0" * 60 + "e-60",
        "0." + "0" * 60 + "7e61",
        "0" * 60 + "5",
        "9.223372036854775807e18",
    ]
    texts += [
        "".join(rng.choices("00019.e+-", k=rng.randint(1, 5))) for _ in range(600)
    ]
    for text, row in zip(
        texts,
        parse_csv_lines(spark, [make_csv_line(**{column: text}) for text in texts]),
        strict=True,
    ):
        expected = parse_exact_integer(text, bits)
        assert (row[column], row.bad_columns) == (
            expected,
            [column] if expected is None else [],
        ), text


def test_float_parsing_accepts_only_finite_decimal_values(spark):
    valid = {
        "1.5": 1.5,
        "+.5": 0.5,
        "5.": 5.0,
        "-2.1E2": -210.0,
        ' "3" ': 3.0,
        "1e-999": 0.0,
        "NaN": None,
        "": None,
    }
    invalid = [
        "1e999",
        "inf",
        "Infinity",
        "nan",
        "1d",
        "0x1p3",
        '"1,5"',
        "1 5",
        "\t1",
        "１",
        '""1""',
    ]
    rows = parse_csv_lines(
        spark, [make_csv_line(v8=text) for text in [*valid, *invalid]]
    )
    assert [(row.v8, row.reason) for row in rows[: len(valid)]] == [
        (value, None) for value in valid.values()
    ]
    assert [row.bad_columns for row in rows[len(valid) :]] == [["v8"]] * len(invalid)


def test_handles_short_long_and_blank_lines(spark):
    short_row, long_row, repeated_header = parse_csv_lines(
        spark, ["4,5", "", "  \r", make_csv_line(v1="x") + ",", HEADER_LINE]
    )
    assert [short_row[name] for name in RECORD] == [4, 5, *[None] * 19]
    assert (long_row.line_no, long_row.reason, long_row.bad_columns) == (
        5,
        "too_many_fields",
        [],
    )
    assert (repeated_header.bad_columns, repeated_header.line) == (
        list(RECORD),
        HEADER_LINE,
    )


def test_maps_fields_by_header_name(spark):
    header = (
        "\ufeff"
        + ",".join(f' "{name}" ' for name in reversed(HEADER_LINE.split(",")))
        + "\r"
    )
    full_row, short_row = parse_csv_lines(
        spark, [",".join(map(str, range(21))) + "\r", "0,7"], header
    )
    assert [full_row[name] for name in RECORD] == list(reversed(range(21)))
    assert (short_row.y, short_row.v20, short_row.v1) == (0, 7, None)


def test_header_check_reports_missing_extra_and_duplicate_columns(spark):
    header = HEADER_LINE.replace("V2,", "v2,").replace("V10,", "V3,") + ","
    (row,) = deliveries.check_headers(
        make_input_df(spark, "export_lines", to_export_line_rows(1, [header, "", "1"]))
    ).collect()
    assert tuple(row) == (1, False, ["V10", "V2"], ["", "v2"], ["V3"], 2)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    export_lines = [HEADER_LINE, *(make_csv_line(v4=str(i)) for i in range(500))]
    files = {"a b": export_lines, "c": export_lines[:4]}
    for name, lines in files.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        delivery = read_csv_files(spark, str(tmp_path))
        rows = delivery.lines.join(delivery.files, "file_id").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    for name, lines in files.items():
        actual = sorted(
            (row.line_no, row.line)
            for row in rows
            if row.path.endswith(f"{name[-1]}.csv")
        )
        assert actual == list(enumerate(lines, start=1))


def test_ingest_accounts_for_every_line_and_overwrites_outputs_on_rerun(
    spark, tmp_path
):
    lines = to_export_line_rows(
        1, [HEADER_LINE, make_csv_line(), make_csv_line(), "x", ""]
    ) + to_export_line_rows(2, ["V1", "1"])
    data_dir = write_input(tmp_path, "export_lines", lines)
    output_dir = tmp_path / "out"
    for _ in range(2):
        assert ingest.raw_export_ingest(spark, data_dir, str(output_dir)).count() == 2
    quarantine_df = spark.read.parquet(str(output_dir / "quarantine"))
    assert collect_by_key(quarantine_df, "file_id", "reason") == {
        1: "bad_value",
        2: "bad_header",
    }


def test_missing_input_or_target_column_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="export_lines"):
        ingest.raw_export_ingest(spark, str(tmp_path))
    data_dir = write_input(
        tmp_path,
        "export_lines",
        to_export_line_rows(1, [HEADER_LINE.replace("Y", "CHURN"), make_csv_line()]),
    )
    with pytest.raises(SchemaError, match=r"missing \['Y'\], extra \['CHURN'\]"):
        ingest.default_validation_run(spark, data_dir)


def test_merge_counts_each_file_exactly_once_after_interruption(
    spark, tmp_path, monkeypatch
):
    data_dir = write_input(
        tmp_path,
        "subscribers",
        [make_subscriber(0), make_subscriber(1), make_subscriber(2, v4=2)],
    )
    output_dir = str(tmp_path / "out")
    write_input(
        tmp_path,
        "export_lines",
        to_export_line_rows(
            1, [HEADER_LINE, make_csv_line(v3="1.0"), make_csv_line(v4="3")]
        ),
    )
    ingest.record_table_merge(spark, data_dir, output_dir)

    write_input(
        tmp_path,
        "export_lines",
        to_export_line_rows(2, [HEADER_LINE, make_csv_line(v4="3")]),
        part=1,
    )
    original_write = VersionedDataset.write

    def fail_on_merged_files_write(dataset, version, df):
        if dataset.name == "merged_files":
            raise InterruptedError
        return original_write(dataset, version, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedDataset, "write", fail_on_merged_files_write)
        ingest.record_table_merge(spark, data_dir, output_dir)
    for _ in range(2):
        merged_df = ingest.record_table_merge(spark, data_dir, output_dir)
        counts_df = merged_df.select("v4", "n_stored", "n_delivered", "merge_action")
        assert sorted(counts_df.collect()) == [
            (1, 2, 1, "matched"),
            (2, 1, 0, "untouched"),
            (3, 0, 2, "inserted"),
        ]


def write_csv(path, phones):
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        "\n".join(
            [
                HEADER_LINE,
                *(make_csv_line(v4=str(phone), y=str(phone % 2)) for phone in phones),
            ]
        )
    )
    return str(path)


def test_reused_file_name_is_merged_only_if_content_is_new(spark, tmp_path):
    for folder, phones in (("in", [1, 2]), ("in", [2, 3]), ("elsewhere", [2, 3])):
        csv_path = write_csv(tmp_path / folder / "export.csv", phones)
        merged_df = ingest.merge_csv_files(spark, csv_path, str(tmp_path / "out"))
    assert sorted(merged_df.select("v4", "n_stored", "n_delivered").collect()) == [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 1),
    ]


def test_merge_writes_only_changed_rows_and_compacts_periodically(spark, tmp_path):
    table = RecordTable(OutputFolder(spark, str(tmp_path), "test"), snapshot_every=2)
    table.start(
        make_input_df(
            spark, "subscribers", [make_subscriber(i, v4=i) for i in range(50)]
        )
    )
    for file_id in (1, 2, 3):
        table.merge(
            make_input_df(
                spark,
                "export_lines",
                to_export_line_rows(file_id, [HEADER_LINE, make_csv_line(v4="7")]),
            )
        )
    assert table.changes.read([1, 2, 3]).count() == 3 and table.snapshots.numbers() == [
        2
    ]
    assert collect_by_key(table.read(), "v4", "n_delivered") == dict.fromkeys(
        range(50), 0
    ) | {7: 3}


def test_train_test_split_is_independent_of_file_paths(spark, tmp_path):
    def get_test_set_phones(folder, file_names):
        for i, name in enumerate(file_names):
            write_csv(tmp_path / folder / f"{name}.csv", range(20 * i, 20 * i + 20))
        staging_dir = ingest.stage_csv_files(spark, str(tmp_path / folder))
        split_df = preparation.stratified_split(spark, staging_dir)
        subscribers_df = spark.read.parquet(f"{staging_dir}/subscribers.parquet").join(
            split_df, "row_idx"
        )
        return sorted(
            subscribers_df.filter("split_set = 'test'").select("v4").collect()
        )

    assert get_test_set_phones("here", "abcd") == get_test_set_phones("there", "zyxw")


def test_logs_every_invalid_file_and_quarantines_every_invalid_line(
    spark, tmp_path, caplog
):
    lines = [
        line
        for file_id in range(7)
        for line in to_export_line_rows(
            file_id, ["V1" if file_id else HEADER_LINE, "x"]
        )
    ]
    ingest.default_validation_run(
        spark, write_input(tmp_path, "export_lines", lines), str(tmp_path / "out")
    )
    assert all(f"file {file_id}: missing" in caplog.text for file_id in range(1, 7))
    assert (
        len(
            collect_by_key(
                spark.read.parquet(str(tmp_path / "out" / "header_check")).filter(
                    "NOT is_valid"
                ),
                "file_id",
            )
        )
        == 6
    )
    assert spark.read.parquet(str(tmp_path / "out" / "quarantine")).count() == 7
