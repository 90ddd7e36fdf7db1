import sys
from contextlib import nullcontext
from types import SimpleNamespace

import pytest

from railgauge.plans.ingest import store_report_pages
from railgauge.sources.report_files import DecodedPage, decode_pdf, read_report_files
from tests.support import to_sorted_tuples


def ingest_report_folder(spark, folder, warehouse):
    def decode_lines_as_pages(content):
        for line in content.decode().splitlines():
            if line.startswith("!"):
                raise ValueError(line[1:])
            if line:
                yield line, [[line.split()]]

    files = read_report_files(spark, str(folder), most_bytes=99)
    return store_report_pages(files, decode_lines_as_pages, warehouse)


def test_read_errors_are_isolated_per_file(spark, tmp_path, warehouse):
    folder = tmp_path / "reports"
    (folder / "archive").mkdir(parents=True)
    files = {
        "whole 100%.pdf": "a b\nc",
        "รายงาน.pdf": "ก\n!torn\nnever read",
        "broken.pdf": "!no header",
        "blank.pdf": "\n",
        "huge.pdf": "a" * 100,
        "other.PDF": "a",
        "archive/old.pdf": "a",
    }
    for name, content in files.items():
        (folder / name).write_text(content)
    assert to_sorted_tuples(ingest_report_folder(spark, folder, warehouse)) == [
        ("blank.pdf", 0, 0, 0, None),
        ("broken.pdf", 0, 0, 0, "no header"),
        ("huge.pdf", 0, 0, 0, "file is too large or cannot be opened"),
        ("whole 100%.pdf", 2, 2, 4, None),
        ("รายงาน.pdf", 1, 1, 1, "torn"),
    ]
    assert ("whole 100%.pdf", 1, "a b", [[["a", "b"]]], None) in to_sorted_tuples(
        warehouse.mart("report_pages").read()
    )


def test_returns_one_row_per_report_regardless_of_name_or_size(
    spark, tmp_path, warehouse
):
    folder = tmp_path / "รายงาน 100%"
    thai_filename = "รายงานประจำปีระบบขนส่งมวลชนกรุงเทพ.pdf"
    (folder / "folder.pdf").mkdir(parents=True)
    files = {
        thai_filename: "a",
        "_b 5%.pdf": "bb",
        ".c.pdf": "ccc",
        "empty.pdf": "",
        "_huge.pdf": "a" * 100,
    }
    for name, content in files.items():
        (folder / name).write_text(content)
    assert to_sorted_tuples(ingest_report_folder(spark, folder, warehouse)) == [
        (".c.pdf", 1, 1, 3, None),
        ("_b 5%.pdf", 1, 1, 2, None),
        ("_huge.pdf", 0, 0, 0, "file is too large or cannot be opened"),
        ("empty.pdf", 0, 0, 0, None),
        (thai_filename, 1, 1, 1, None),
    ]


def test_empty_folder_returns_no_rows(spark, tmp_path, warehouse):
    (tmp_path / "reports").mkdir()
    assert (
        to_sorted_tuples(ingest_report_folder(spark, tmp_path / "reports", warehouse))
        == []
    )


def test_decode_pdf_wraps_pdfplumber_and_raises_if_missing(monkeypatch):
    page = SimpleNamespace(
        extract_text=lambda: "text", extract_tables=lambda: [[["a"]]]
    )
    fake_pdfplumber = SimpleNamespace(
        open=lambda _: nullcontext(SimpleNamespace(pages=[page]))
    )
    monkeypatch.setitem(sys.modules, "pdfplumber", fake_pdfplumber)
    assert list(decode_pdf(b"")) == [DecodedPage("text", [[["a"]]])]
    monkeypatch.setitem(sys.modules, "pdfplumber", None)
    with pytest.raises(ImportError, match=r"railgauge\[pdf\]"):
        list(decode_pdf(b""))
