"""Tests for reading and staging CSV exports. All malformed files are synthetic."""

from __future__ import annotations

import gzip
import itertools
import random
import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lodgemart.ingest.staging import (
    LISTINGS,
    REVIEWS,
    read_export,
    stage_listing_exports,
    stage_review_exports,
)
from lodgemart.sources import scratch
from lodgemart.sources.csv_exports import (
    BYTE_ORDER_MARK,
    CHUNK_LINES,
    MissingExportError,
    parse_export,
    read_lines,
)
from tests import by_hand
from tests.tables import write_tables

LOAD_DATE = date(2026, 3, 2)


def parse_records(spark, path, columns, chunk_lines=CHUNK_LINES):
    records = parse_export(
        read_lines(spark, str(path), LOAD_DATE), columns, chunk_lines
    ).records
    return sorted(tuple(row) for row in records.select("row_num", *columns).collect())


def random_csv(rng: random.Random, num_records: int) -> str:
    unquoted = ["", "x", " y ", "NA", "na", '5" nail', "back\\", "é"]
    quoted = [
        '""',
        '"NA"',
        '"a,b"',
        '""""',
        '"l1\nl2"',
        '"\r\n"',
        '"\n\n"",\n"""',
        '",\n"',
        '"' + "long\n" * 12 + '"',
    ]
    newline = rng.choice(["\n", "\r\n"])
    header = rng.sample(["a", "b", '"c"', '"other\ncolumn"'], 4)
    rows = [header] + [
        rng.choices(unquoted * 2 + quoted, k=rng.randint(1, 4))
        for _ in range(num_records)
    ]
    text = "".join(",".join(row) + newline * rng.choice([1, 1, 1, 3]) for row in rows)
    return rng.choice(["", BYTE_ORDER_MARK, newline * 9]) + text.removesuffix(
        rng.choice(["", newline])
    )


@pytest.mark.parametrize(
    ("block_bytes", "chunk_lines"), [(2**27, CHUNK_LINES), (2**27, 1), (700, 5)]
)
def test_parsing_matches_csv_module_across_split_sizes(
    spark, set_option, tmp_path, block_bytes, chunk_lines
):
    rng = random.Random(block_bytes + chunk_lines)
    contents = [random_csv(rng, num_records) for num_records in (400, 0, 3, 150)] + [
        "",
        "\n",
    ]
    for index, content in enumerate(contents):
        (tmp_path / f"{index}.csv").write_bytes(content.encode())
    set_option("spark.sql.files.maxPartitionBytes", block_bytes)

    files = [
        {"file_id": index, "load_date": LOAD_DATE, "content": content}
        for index, content in enumerate(contents)
    ]
    expected = [
        (row["row_num"], *map(row.get, "abcd"))
        for row in by_hand.iter_export_records(files, "abcd")
    ]
    assert parse_records(spark, tmp_path, list("abcd"), chunk_lines) == expected


def test_parsing_tolerates_split_size_changes_during_read(
    spark, set_option, monkeypatch, tmp_path
):
    (tmp_path / "a.csv").write_text(
        "id,name\n" + "".join(f'{key},"two\nlines {key}"\n' for key in range(300))
    )
    split_sizes = itertools.cycle([2**27, 900])
    materialize = scratch.materialize

    def materialize_and_change_split_size(df, label):
        materialized = materialize(df, label)
        set_option("spark.sql.files.maxPartitionBytes", next(split_sizes))
        return materialized

    set_option("spark.sql.files.maxPartitionBytes", 1300)
    monkeypatch.setattr(scratch, "materialize", materialize_and_change_split_size)
    assert parse_records(spark, tmp_path, ["name"], 7) == [
        (key + 1, f"two\nlines {key}") for key in range(300)
    ]


def test_single_line_records_use_from_csv_without_shuffle(spark, tmp_path, capsys):
    (tmp_path / "a.csv").write_text('id,name\n1,"a,b"\n2,"c\nd"\n3,e\n')
    parse_export(
        read_lines(spark, str(tmp_path), LOAD_DATE), ["id", "name"]
    ).records.explain()
    plan = capsys.readouterr().out
    assert "from_csv" in plan and not re.search(r"\bExchange ", plan)


@pytest.mark.parametrize(
    ("encoding", "name"),
    [("cp1252", "5 €"), ("shift_jis", "表の宿"), ("utf-8-sig", "Łąka")],
)
def test_reads_non_default_encodings(spark, tmp_path, encoding, name):
    (tmp_path / "listings.csv").write_bytes(f'name,id\n"{name}",1\n'.encode(encoding))
    records = read_export(spark, LISTINGS, str(tmp_path), LOAD_DATE, encoding).records
    assert records.select("id", "name").collect() == [("1", name)]


def test_header_names_and_null_markers_require_exact_match(spark, tmp_path):
    path = tmp_path / "reviews.csv"
    path.write_text('Date,listing_id, date\nx, NA,y\nx,"#N/A",y\n,,\n \n')
    expected = [(1, " NA", None), (2, None, None), (3, None, None), (4, None, None)]
    assert parse_records(spark, path, ["listing_id", "date"]) == expected


def test_reads_compressed_exports(spark, tmp_path):
    (tmp_path / "reviews.csv.gz").write_bytes(gzip.compress(b'listing_id\n"1\n2"\n3\n'))
    assert parse_records(spark, tmp_path, ["listing_id"]) == [(1, "1\n2"), (2, "3")]


@pytest.mark.parametrize(
    ("encoding", "name"),
    [("ISO-8859-1", "Café"), ("UTF-8", "Caf\N{REPLACEMENT CHARACTER}")],
)
def test_latin_1_bytes_are_decoded_or_replaced_depending_on_encoding(
    spark, tmp_path, encoding, name
):
    (tmp_path / "listings.csv").write_bytes("name,id\nCafé,1\n".encode("latin-1"))
    records = read_export(spark, LISTINGS, str(tmp_path), LOAD_DATE, encoding).records
    assert records.select("id", "name").collect() == [("1", name)]


def test_unclosed_quote_raises_with_file_name(spark, tmp_path):
    (tmp_path / "torn.csv").write_text('id,name\n1,"open\n2,b\n')
    with pytest.raises(Exception, match=r"never closed in .*torn\.csv"):
        parse_records(spark, tmp_path, ["id"])


@pytest.mark.parametrize("name", ["absent.csv", "."])
def test_missing_export_raises(spark, tmp_path, name):
    (tmp_path / "_SUCCESS").touch()
    with pytest.raises(MissingExportError):
        read_export(spark, LISTINGS, str(tmp_path / name), LOAD_DATE)


@pytest.mark.parametrize("job", [stage_listing_exports, stage_review_exports])
def test_empty_archive_raises_missing_export_error(spark, empty_dir, job):
    with pytest.raises(MissingExportError):
        job(spark, empty_dir)


def test_plain_csv_requires_load_date(spark, tmp_path):
    (tmp_path / "reviews.csv").write_text("listing_id,date\n")
    with pytest.raises(ValueError, match="load date"):
        read_export(spark, REVIEWS, str(tmp_path))


def test_staging_overwrites_previous_output(spark, tmp_path):
    for run, content in enumerate(["listing_id\n1\n2\n", "listing_id\n3\n"]):
        files = [
            {
                "file_id": 1,
                "load_date": LOAD_DATE,
                "file_name": "reviews.csv",
                "content": content,
            }
        ]
        data_dir = write_tables(tmp_path / f"data{run}", review_files=files)
        staged = stage_review_exports(
            spark, data_dir, output_dir=str(tmp_path / "staging")
        )
    assert staged.collect() == [(LOAD_DATE, 1, "20260302_000000", "3", None)]


def test_staging_small_files_shares_directories_preserves_order_and_avoids_skew(
    spark, set_option, tmp_path
):
    set_option("spark.sql.files.minPartitionNum", 8)
    ids = {
        key**3: [f"{key}-{line}" for line in range(3000 if key < 16 else 2)]
        for key in range(200)
    }
    files = [
        {"file_id": key, "load_date": LOAD_DATE, "content": "\n".join(["id", *lines])}
        for key, lines in ids.items()
    ]
    data_dir = write_tables(
        tmp_path, listing_files=random.Random(1).sample(files, len(files))
    )
    with scratch.scratch_scope(spark):
        staged = stage_listing_exports(
            spark, data_dir, output_dir=str(tmp_path / "staging")
        )
        (landing_dir,) = Path(scratch.scratch_path(spark, "any")).parent.glob(
            "listings_*"
        )
        assert (
            len(list(landing_dir.glob("*/*/*.txt"))) == 200
            and len(list(landing_dir.rglob("*"))) < 210
        )
    expected = list(enumerate(itertools.chain(*ids.values()), 1))
    assert sorted(staged.select("row_num", "id").collect()) == expected
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("staging/**/*.parquet")
        )
        < len(expected) / 2
    )
