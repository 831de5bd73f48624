"""Tests for reading source exports and writing JSON records. All file contents are synthetic."""

import csv
import io
import json
import random
from datetime import datetime
from math import inf, nan

import pytest

from starmart.schemas import (
    CSV_ARCHIVE,
    FACTS,
    HEADERS,
    STAGED,
    TEXT_EXPORT,
    WORKBOOK_EXPORT,
)
from starmart.session import setting_held
from starmart.sources import csv_files
from starmart.sources.csv_splits import UnclosedQuoteError
from starmart.sources.exports import read_preferred_export
from starmart.sources.jobs import export_json_records
from tests.awkward_rows import CSV_RECORD, CSV_TEXTS
from tests.support import (
    HEADER,
    create_df,
    sheet_line,
    staged_fact,
    text_line,
    collect_sorted_tuples,
    write_tables,
)


def random_csv(seed):
    rng, buffer = random.Random(seed), io.StringIO()
    writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
    writer.writerow(rng.sample([*HEADERS.values(), "Till"], 8))
    for _ in range(60):
        writer.writerow(
            "".join(rng.choices('ab ,"\né\\', k=rng.randrange(5)))
            for _ in range(rng.randint(6, 9))
        )
    return buffer.getvalue()


def csv_with_inch_marks():
    """Return CSV text with quotes in unquoted fields, quoted line breaks and one field spanning several splits."""
    cells = [
        'FRAME 7" SIZE',
        '2"x3"',
        '"two\n\nlines"',
        '"ends,\n"',
        '"\n"",""\n"',
        "cup",
        "",
    ]
    records = [",".join(random.Random(n).choices(cells, k=3)) for n in range(100)]
    records[50] = '1,"' + 'long, ""quoted""\n' * 150 + '",2'
    return "\n".join(["InvoiceNo,Description,Country", *records])


TEXTS = [*CSV_TEXTS, *map(random_csv, range(6)), csv_with_inch_marks()]
FILES = {f"{'Zéa'[n % 3]} +{n}%.csv": text for n, text in enumerate(TEXTS)}


def parse_with_python_csv(text):
    return [
        row
        for row in csv.reader(io.StringIO(text.removeprefix("\N{BOM}"), newline=""))
        if row
    ] or [[]]


def reference_invoice_lines():
    for name in sorted(FILES):
        header, *records = parse_with_python_csv(FILES[name])
        for position, record in enumerate(records, start=1):
            malformed = len(record) > len(header)
            cells = (
                {}
                if malformed
                else {
                    k: v
                    for k, v in zip(header, record, strict=False)
                    if v not in ("", "NA")
                }
            )
            yield name, position, *map(cells.get, HEADERS.values()), malformed


def assert_matches_python_csv(files):
    assert collect_sorted_tuples(csv_files.parse_invoice_lines(files)) == [
        (n, *line) for n, line in enumerate(reference_invoice_lines())
    ]
    assert collect_sorted_tuples(files.headers) == [
        (name, parse_with_python_csv(FILES[name])[0]) for name in sorted(FILES)
    ]


def test_archived_files_match_python_csv(spark):
    archive_df = create_df(
        spark,
        CSV_ARCHIVE,
        [{"file_name": name, "content": text} for name, text in FILES.items()],
    )
    assert_matches_python_csv(csv_files.from_texts(archive_df))


@pytest.mark.parametrize("split_bytes", ["128m", "700"])
def test_folder_files_match_python_csv_regardless_of_split_size(
    spark, tmp_path, as_if_large, split_bytes
):
    for name, text in (FILES | {"notes.txt": "not an export"}).items():
        (tmp_path / name).write_bytes(text.encode())
    with setting_held(spark, "spark.sql.files.maxPartitionBytes", split_bytes):
        assert_matches_python_csv(csv_files.from_folder(spark, str(tmp_path)))


def test_row_numbering_is_unchanged_above_broadcast_file_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "MAX_BROADCAST_FILES", 2)
    for name, text in FILES.items():
        (tmp_path / name).write_bytes(text.encode())
    assert_matches_python_csv(csv_files.from_folder(spark, str(tmp_path)))


def test_unclosed_quote_raises_with_record_number_and_file_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text('InvoiceNo,Description\n1,cup\n2,"mug\n3,pot\n')
    with pytest.raises(UnclosedQuoteError, match="Record 2 of a.csv"):
        csv_files.from_folder(spark, str(tmp_path))


def test_preserves_long_fields_and_unescaped_quotes(spark):
    long_field = 'a,"b"\n' * 50_000
    content = (
        'InvoiceNo,Description\n1,"'
        + long_field.replace('"', '""')
        + '"\n2,8" tile\n3,cup'
    )
    archive_df = create_df(
        spark, CSV_ARCHIVE, [{"file_name": "a.csv", "content": content}]
    )
    lines_df = csv_files.parse_invoice_lines(csv_files.from_texts(archive_df))
    assert collect_sorted_tuples(lines_df, "invoice_no", "description") == [
        ("1", long_field),
        ("2", '8" tile'),
        ("3", "cup"),
    ]


def test_export_precedence_is_workbook_then_text_then_csv(spark, tmp_path):
    def read_first_description():
        return read_preferred_export(spark, str(tmp_path)).first().description

    with pytest.raises(FileNotFoundError, match=str(tmp_path)):
        read_first_description()
    (tmp_path / "export.CSV").write_text(f"{HEADER}\n{CSV_RECORD}")
    assert read_first_description() == "Mug"
    write_tables(tmp_path, {TEXT_EXPORT: [text_line(0, description="text")]})
    assert read_first_description() == "text"
    write_tables(tmp_path, {WORKBOOK_EXPORT: [sheet_line(0, description="workbook")]})
    assert read_first_description() == "workbook"


def test_export_writes_strict_json_and_keeps_null_fields(spark, tmp_path):
    timestamp = datetime(2024, 1, 2, 3, 4, 5, 600)
    row = staged_fact(
        1,
        1,
        unit_price=nan,
        total_amount=-inf,
        invoice_no='"é\n',
        transaction_date=timestamp,
    )
    export_json_records(
        spark, write_tables(tmp_path, {STAGED[FACTS]: [row]}), str(tmp_path / "out")
    )
    (line,) = [
        line
        for part in tmp_path.glob("out/*/*/part-*.json")
        for line in part.read_bytes().splitlines()
    ]
    expected = row | {
        "unit_price": None,
        "total_amount": None,
        "transaction_date": "2024-01-02T03:04:05.000600",
    }
    assert json.loads(line, parse_constant=pytest.fail) == expected
