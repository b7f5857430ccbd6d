"""Tests for the CSV readers and landing zone, including round trips with Python's csv module."""

import csv
import gzip
import io
import logging
import random
import re

import pytest
from pyspark.sql.functions import spark_partition_id

from reviewflow.operators.landing import LandingZone
from reviewflow.plans.ingest import (
    land_review_files,
    profile_csv_exports,
    read_review_folder,
)
from reviewflow.reporting import create_summary_df
from reviewflow.sources.csv_files import read_all_cells, read_cells, read_named_cells
from reviewflow.sources.review_csv import (
    parse_delivery_cells,
    read_folder_cells,
    cast_review_columns,
)
from reviewflow.sources.tables import REVIEW_COLUMNS
from reviewflow.sources.typed_csv import read_csv
from reviewflow.sources.versioned import VersionedTable
from tests.support.odd_rows import CSV_FILES, HEADER
from tests.support.settings import session_settings
from tests.support.tables import assert_same_rows, sorted_rows, write_tables


def make_deliveries_df(spark, csv_by_file_id):
    """Build a deliveries DataFrame from a mapping of file ID to CSV text."""
    return create_summary_df(
        spark, list(csv_by_file_id.items()), "file_id bigint, csv_text string"
    )


def write_folder(folder, contents):
    """Write each string to its own CSV file and return the folder path."""
    for i, content in enumerate(contents):
        (folder / f"export {i}.csv").write_bytes(content.encode())
    return str(folder)


@pytest.fixture
def read_in_blocks(spark):
    """Return a folder reader that forces the large-file code path with a given block size."""

    def read(path, block_bytes, columns=REVIEW_COLUMNS, reader=read_cells):
        settings = {
            "spark.sql.execution.arrow.maxRecordsPerBatch": 1 + block_bytes // 30,
            "spark.sql.files.maxPartitionBytes": block_bytes,
            "spark.sql.files.maxPartitionNum": 8,
        }
        with session_settings(spark, settings):
            return reader(spark, path, columns, whole_file_bytes=0)

    return read


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"], ids=["lf", "crlf", "cr"])
@pytest.mark.parametrize(
    "quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL], ids=["minimal", "all"]
)
def test_random_cells_round_trip(spark, tmp_path, read_in_blocks, line_end, quoting):
    # Generate synthetic cells from characters that commonly break CSV parsers.
    rng, alphabet = random.Random(7), 'a"",\n\\ \t\0\uffff#é👍'
    records = [
        ["".join(rng.choices(alphabet, k=rng.randint(0, 5))) for _ in range(10)]
        for _ in range(2000)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end, quoting=quoting).writerows(
        [HEADER.split(","), *records]
    )
    expected = sorted(records)

    table_df = parse_delivery_cells(
        make_deliveries_df(spark, {1: buffer.getvalue()})
    ).drop("file_id")
    folder_df = read_folder_cells(spark, write_folder(tmp_path, [buffer.getvalue()]))
    blocks_df = read_in_blocks(str(tmp_path), 10_000)
    assert any(name.endswith(".parquet") for name in blocks_df.inputFiles())
    for cells_df in (
        table_df,
        folder_df.drop("file_path"),
        blocks_df.drop("file_path"),
    ):
        rows = cells_df.collect()
        assert not any("" in row for row in map(tuple, rows))
        assert sorted([cell or "" for cell in row] for row in rows) == expected


def test_table_and_folder_readers_match_on_edge_cases(spark, tmp_path, caplog):
    table_df = cast_review_columns(
        parse_delivery_cells(make_deliveries_df(spark, dict(enumerate(CSV_FILES))))
    )
    with caplog.at_level(logging.INFO, "reviewflow"):
        folder_df = read_review_folder(spark, write_folder(tmp_path, CSV_FILES))
    assert_same_rows(folder_df.drop("file_path"), table_df.drop("file_id"))
    schema, preview = caplog.messages
    assert "review_time" in schema
    assert len(preview.splitlines()) == 2 + 5


def test_large_cell_with_escaped_quotes_is_not_truncated(spark):
    text = 'say "tea",\n' * 100_000
    content = f'{HEADER}\n1,P,U,N,0,0,5,1,S,"{text.replace('"', '""')}"\n'
    assert (
        parse_delivery_cells(make_deliveries_df(spark, {1: content})).first().text
        == text
    )


def test_skewed_deliveries_are_parsed_across_all_cores(spark, tmp_path):
    record = f"\n1,P,U,N,0,0,5,1,S,{'tea ' * 250}"
    deliveries_df = make_deliveries_df(
        spark, {1: HEADER + record * 10_000, 2: HEADER + record}
    )
    cells_df = parse_delivery_cells(deliveries_df).withColumn(
        "task", spark_partition_id()
    )
    partition_counts = cells_df.groupBy("task").count().collect()
    assert len(partition_counts) == spark.sparkContext.defaultParallelism
    assert sum(row["count"] for row in partition_counts) == 10_001

    zone = LandingZone(spark, str(tmp_path))
    zone.land(deliveries_df)
    assert sorted_rows(zone.accounts().select("records", "landed")) == [
        (1, 1),
        (10_000, 10_000),
    ]


def test_unmatched_quote_does_not_merge_records(spark):
    content = f'{HEADER}\n1,P,U,N,0,0,5,1,S,a 5" tin\n2,P,U,N,0,0,4,1,S,fine\n'
    cells_df = parse_delivery_cells(make_deliveries_df(spark, {1: content}))
    assert sorted_rows(cells_df.select("review_id", "text")) == [
        ("1", 'a 5" tin'),
        ("2", "fine"),
    ]


@pytest.mark.parametrize("first_end", ["\n", "\r\n", "\r"], ids=["lf", "crlf", "cr"])
def test_all_readers_normalize_line_endings(spark, tmp_path, read_in_blocks, first_end):
    content = f'\ufeff{HEADER}{first_end}1,P\r\n\r\n2,\r3,"a\r\nb\rc\n\r\r\n"\r\n4,R\n'
    folder = write_folder(tmp_path, [content])
    table_df = parse_delivery_cells(make_deliveries_df(spark, {1: content}))
    for cells_df in (
        table_df,
        read_folder_cells(spark, folder),
        read_in_blocks(folder, 7),
    ):
        rows = sorted_rows(cells_df.select("review_id", "product_id"))
        assert rows == [("1", "P"), ("2", None), ("3", "a\nb\nc\n\n\n"), ("4", "R")]


def test_cells_and_headers_can_span_multiple_blocks(spark, tmp_path, read_in_blocks):
    long_cell = "a line without quotes\n\n" * 12
    large_csv = (
        f'\n"Review\nid",Text.en\n1,"{long_cell}"\n\n2,"say ""tea""\n"\n3\n4,x,surplus'
    )
    small_csv = "\n" * 120 + '"Review\nid",Text.en\n5,y'
    folder = write_folder(
        tmp_path, [large_csv, large_csv.replace("tea", "jam"), small_csv]
    )
    expected_df = read_all_cells(spark, folder)
    assert expected_df.columns == ["Review\nid", "Text.en"]
    cells_df = read_in_blocks(folder, 50, expected_df.columns).drop("file_path")
    assert_same_rows(cells_df, expected_df)
    assert sorted_rows(cells_df)[:2] == [("1", long_cell)] * 2


def test_block_boundary_records_need_no_further_shuffle(
    tmp_path, read_in_blocks, capsys
):
    folder = write_folder(tmp_path, ["Id,Text\n" + '1,"tea\nand jam"\n,\n' * 2])
    cells_df = read_in_blocks(folder, 10, ["Id", "Text"]).drop("file_path")
    cells_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert sorted_rows(cells_df) == [("1", "tea\nand jam")] * 2 + [(None, None)] * 2


def test_block_and_whole_file_reads_match_on_malformed_csv(
    spark, tmp_path, read_in_blocks
):
    # The files are deliberately malformed: random quotes, commas and line endings.
    rng = random.Random(3)
    contents = [
        "".join(rng.choices('ab"",,\n\r', k=rng.randrange(400))) for _ in range(30)
    ]
    folder = write_folder(tmp_path, contents)
    assert_same_rows(read_in_blocks(folder, 45), read_folder_cells(spark, folder))


def test_large_files_with_single_line_records_skip_staging(
    spark, tmp_path, read_in_blocks
):
    # Synthetic records: a duplicate; quoted, empty, missing and extra cells; an unmatched quote.
    body = (
        '1,tea\r\n1,tea\n\n2,"a, ""b"""\r,\n \n3,""\n4\n5,x,surplus\n\ufeff6,a 5" tin'
    )
    folder = write_folder(
        tmp_path, [f"Id,Text\n{body}", f"\ufeffId,Text\r\n{body}\n", "Id,Text"]
    )
    cells_df = read_in_blocks(folder, 11)
    assert all(name.endswith(".csv") for name in cells_df.inputFiles())
    assert cells_df.count() == 2 * 9
    assert_same_rows(cells_df, read_folder_cells(spark, folder))
    by_name_df = read_in_blocks(folder, 11, ["text", "id"], read_named_cells)
    assert_same_rows(by_name_df, read_named_cells(spark, folder, ["text", "id"]))
    assert_same_rows(read_all_cells(spark, folder, 0), read_all_cells(spark, folder))


# Synthetic files where a line's text alone does not identify it as a header or a complete record.
@pytest.mark.parametrize(
    "contents",
    [
        pytest.param(["Id,Text\n1,a\n2,b\nId,Text\n3,c"], id="repeated_header"),
        pytest.param(
            ["Id,Text\nText,Id\n1,a", "Text,Id\nId,Text\nb,2"], id="other_header"
        ),
        pytest.param(["\nId,Text\n1,a"], id="blank_first_line"),
        pytest.param(
            ["Id,Text\n1,a", 'Id,Text\n2,b\n3,c\n4,"d\ne"'], id="late_line_break"
        ),
    ],
)
def test_block_reader_handles_ambiguous_lines(
    spark, tmp_path, read_in_blocks, contents
):
    folder = write_folder(tmp_path, contents)
    assert_same_rows(read_in_blocks(folder, 9), read_folder_cells(spark, folder))


def test_gzip_file_is_staged_as_splittable_parquet(spark, tmp_path):
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"Id,Text\n1,tea\n"))
    cells_df = read_all_cells(spark, str(tmp_path))
    assert any(name.endswith(".parquet") for name in cells_df.inputFiles())
    assert sorted_rows(cells_df) == [("1", "tea")]


def test_reads_mixed_gzip_and_uncompressed_files(spark, tmp_path):
    content = f'{HEADER}\r2,"line one\r\nline two"\r'
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(content.encode()))
    cells_df = read_folder_cells(spark, write_folder(tmp_path, [content]))
    assert sorted_rows(cells_df.select("product_id")) == [("line one\nline two",)] * 2


def test_column_order_can_differ_between_files(spark, tmp_path, read_in_blocks):
    contents = [
        "Text,Id,SCORE\ngood,1,5",
        '\ufeff"Score", text \n1,bad\n2',
        "Text\nalone",
        "",
    ]
    folder = write_folder(tmp_path, contents)
    columns = ["score", "text"]
    blocks_df = read_in_blocks(folder, 9, columns, read_named_cells)
    for cells_df in (read_named_cells(spark, folder, columns), blocks_df):
        assert sorted_rows(cells_df) == [
            ("1", "bad"),
            ("2", None),
            ("5", "good"),
            (None, "alone"),
        ]


def test_read_csv_infers_schema_and_rejects_mismatched_headers(spark, tmp_path):
    df = read_csv(
        spark, write_folder(tmp_path, ['Id,Text\n1,"He said ""hi""\nline two, ok"\n'])
    )
    assert df.dtypes == [("Id", "int"), ("Text", "string")]
    assert sorted_rows(df) == [(1, 'He said "hi"\nline two, ok')]
    with pytest.raises(ValueError, match="one header"):
        read_csv(spark, write_folder(tmp_path, ["Id,Text", "Text,Id"]))


def test_profiles_arbitrary_exports_and_writes_typed_tables(spark, tmp_path):
    columns = {
        "n": ([" 5 ", "05", "-7", ""], "int", 1, 2),
        "big.one": (["1", "2147483648", '""', ""], "bigint", 2, 2),
        "x": (["0", "-0.0", "1e3", "NaN"], "double", 0, 3),
        "at": (
            ["2024-01-01T12:00", "2024-01-01T13:00:00.0+01:00", "", ""],
            "timestamp",
            2,
            1,
        ),
        "never": (["2024-13-01T12:00:00", "", "", ""], "string", 3, 1),
        "N": (["5", " 5", "5", "n/a"], "string", 0, 3),
        "": (["", "", "", ""], "string", 4, 0),
    }
    lines = [columns, *zip(*(cells for cells, *_ in columns.values()))]
    (tmp_path / "in" / "bare").mkdir(parents=True)
    (tmp_path / "in" / "mixed [1].csv").write_text("\n".join(map(",".join, lines)))
    write_folder(tmp_path / "in" / "bare", ["only"] * 2)

    profile_df = profile_csv_exports(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    expected_names = ["n", "big.one", "x", "at", "never", "N_6", "_7"]
    assert sorted_rows(profile_df) == [("bare", 1, "only", "string", 0, 0)] + [
        ("mixed [1].csv", i + 1, expected_names[i], *stats)
        for i, (_, *stats) in enumerate(columns.values())
    ]
    assert spark.read.parquet(str(tmp_path / "out" / "mixed*")).count() == 4


def test_landing_does_not_shuffle_csv_text(spark, tmp_path, monkeypatch, capsys):
    plans, original_write = [], VersionedTable.write

    def capture_plan_and_write(table, df, **options):
        df.explain("formatted")
        plans.append(capsys.readouterr().out)
        original_write(table, df, **options)

    monkeypatch.setattr(VersionedTable, "write", capture_plan_and_write)
    for file_ids in (range(10, 20), [3, 25, 26]):
        for file_id in file_ids:
            files = [{"file_id": file_id, "csv_text": f"{HEADER}\n{file_id // 2}"}]
            data_dir = write_tables(tmp_path / "data", review_files=files)
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
            reconciliation_df = land_review_files(
                spark, data_dir, str(tmp_path / "zone")
            )
    assert reconciliation_df.count() == 13
    shuffle_inputs = re.findall(r"\) Exchange\n(.*)", "".join(plans))
    assert len(plans) == 2 and not any(
        "csv_text" in columns for columns in shuffle_inputs
    )
    assert "GreaterThan(file_id,19)" in plans[1]


def test_landing_quarantines_invalid_records_and_is_idempotent(spark, tmp_path):
    valid = "1,P,U,N,0,2,5,9,S,T"
    bad_shape = "2,P"
    bad_number = "3,P,U,N,n/a,0,5,9,S,T"
    first_batch = {5: "\n".join([HEADER, valid, bad_shape, bad_number])}
    zone = LandingZone(spark, str(tmp_path))

    zone.land(make_deliveries_df(spark, first_batch))
    zone.land(make_deliveries_df(spark, first_batch))
    assert len(list(tmp_path.iterdir())) == 1
    assert sorted_rows(zone.reviews()) == [
        (5, 1, "P", "U", "N", 0, 2, "5", 9, "S", "T")
    ]
    assert sorted_rows(zone.quarantine()) == [
        (5, "bad_number", bad_number),
        (5, "bad_shape", bad_shape),
    ]

    zone.land(
        make_deliveries_df(
            spark, first_batch | {4: first_batch[5], 6: f"{HEADER}\n{valid}"}
        )
    )
    assert sorted_rows(zone.accounts()) == [
        (4, True, 3, 0, 0, 0),
        (5, False, 3, 1, 1, 1),
        (6, False, 1, 0, 0, 1),
    ]
