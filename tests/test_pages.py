"""Test page extraction against a slow, independent reference implementation built on Python's HTMLParser."""

import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from railgauge.functions.html import parse_tables
from railgauge.queries import ingestion, ingestion_sql, warehouse, warehouse_sql
from tests.support import assert_matches_sql, assert_same_rows, run_sql


class ReferenceTableParser(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.tables, self.open, self.text = [], [], ""
        self.feed(html)
        self.close()
        self.flush()

    def flush(self):
        if self.open and self.open[-1]["inside"] == "cell":
            self.open[-1]["rows"][-1][-1] += self.text.strip()
        self.text = ""

    def handle_data(self, data):
        self.text += "" if self.cdata_elem else data

    def handle_comment(self, data):
        self.flush()

    def handle_starttag(self, tag, attrs):
        self.flush()
        if tag == "table":
            self.tables.append([])
            self.open.append({"rows": self.tables[-1], "inside": "table"})
        elif self.open and tag == "tr":
            self.open[-1]["rows"].append([])
            self.open[-1]["inside"] = "row"
        elif self.open and tag in ("td", "th") and self.open[-1]["inside"] != "table":
            self.open[-1]["rows"][-1].append("")
            self.open[-1]["inside"] = "cell"

    def handle_endtag(self, tag):
        self.flush()
        if self.open and tag == "table":
            self.open.pop()
        elif self.open and tag == "tr":
            self.open[-1]["inside"] = "table"
        elif self.open and tag in ("td", "th") and self.open[-1]["inside"] == "cell":
            self.open[-1]["inside"] = "row"


def read_pages(folder):
    return pq.read_table(f"{folder}/ridership_pages.parquet").to_pylist()


def reference_rows(folder):
    for page in read_pages(folder):
        for table_idx, table in enumerate(
            ReferenceTableParser(page["html"] or "").tables
        ):
            non_empty_rows = [
                (row_idx, cells) for row_idx, cells in enumerate(table) if cells
            ]
            for row_idx, cells in non_empty_rows[1:]:
                if len(cells) > 1:
                    yield page, (page["page_id"], table_idx, row_idx), non_empty_rows[
                        0
                    ][1], cells


def reference_parse_number(text):
    cleaned = re.sub("[, ]", "", text or "")
    return (
        Decimal(cleaned)
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d{1,2})?", cleaned, re.I)
        else None
    )


def reference_parse_date(text):
    formats = {
        r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
        r"\d{4}-\d\d": "%Y-%m",
        r"\w+ \d{4}": "%B %Y",
    }
    for pattern, date_format in formats.items():
        if re.fullmatch(pattern, text, re.ASCII):
            try:
                return datetime.strptime(text, date_format).date()
            except ValueError:
                return None
    return None


def reference_records(folder):
    for page, key, headers, cells in reference_rows(folder):
        patterns = ("month|period", "blue", "purple", "total", "")
        values = {
            next(p for p in patterns if re.search(p, header, re.I)): cell
            for header, cell in zip(headers, cells)
        }
        if patterns[0] in values:
            yield page, key, values[patterns[0]], [
                reference_parse_number(values.get(p)) for p in patterns[1:4]
            ]


def reference_ridership(folder):
    for page, key, period, numbers in reference_records(folder):
        for line, number in zip(("MRT Blue Line", "MRT Purple Line"), numbers):
            if number and abs(number) < 10**16 and reference_parse_date(period):
                yield *key, reference_parse_date(period), line, number.quantize(
                    Decimal("0.01"), ROUND_HALF_UP
                ), page["fetched_at"]


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_table_rows_match_reference(spark, folder):
    expected = [
        (*key, headers, cells) for _, key, headers, cells in reference_rows(folder)
    ]
    assert expected
    assert_same_rows(ingestion.html_table_rows(spark, folder), expected)


def test_mapped_records_match_reference(spark, folder):
    expected = [
        (
            *key,
            period,
            *(None if number is None else float(number) for number in numbers),
        )
        for _, key, period, numbers in reference_records(folder)
    ]
    assert_same_rows(ingestion.map_header_columns(spark, folder), expected)


def test_quarantines_only_pages_without_records(spark, folder):
    valid_page_ids = {page["page_id"] for page, *_ in reference_records(folder)}
    expected = [
        (page["page_id"], page["url"], page["fetched_at"].date(), page["html"])
        for page in read_pages(folder)
        if page["page_id"] not in valid_page_ids
    ]
    assert expected
    assert_same_rows(ingestion.quarantine_pages(spark, folder), expected)


def test_loaded_figures_match_reference_and_get_new_unique_ids(spark, folder):
    loaded_df = ingestion.ingest_pages(spark, folder)
    assert_same_rows(loaded_df.drop("id"), list(reference_ridership(folder)))
    ids = [row.id for row in loaded_df.collect()]
    assert len(set(ids)) == len(ids)
    assert (
        min(ids)
        > run_sql("SELECT max(id) FROM monthly_ridership", folder)[0][0].as_py()
    )


def test_rejected_figures_have_rejection_reason(spark, folder):
    expected = [
        (
            *key,
            line,
            period,
            "value_too_large" if reference_parse_date(period) else "invalid_period",
        )
        for _, key, period, numbers in reference_records(folder)
        for line, number in zip(("MRT Blue Line", "MRT Purple Line"), numbers)
        if number and (abs(number) >= 10**16 or not reference_parse_date(period))
    ]
    assert expected
    assert_same_rows(
        ingestion.rejected_page_figures(spark, folder).drop("value_text"), expected
    )


def test_stream_keeps_latest_figure_per_month_and_line(spark, folder):
    groups = {}
    for (
        page_id,
        table_idx,
        row_idx,
        day,
        line,
        value,
        fetched_at,
    ) in reference_ridership(folder):
        groups.setdefault((day.replace(day=1), line), []).append(
            (fetched_at, page_id, table_idx, row_idx, value)
        )
    expected = [
        (*key, max(rows)[4], max(rows)[1], max(rows)[0], len(rows))
        for key, rows in groups.items()
    ]
    assert_same_rows(ingestion.stream_page_figures(spark, folder), expected)


def test_monthly_refresh_includes_existing_and_extracted_rows(spark, folder, landing):
    for table in ("monthly_ridership", "fiscal_ridership"):
        landing.add(table, pq.read_table(f"{folder}/{table}.parquet"))
    columns = ("report_month", "line_name", "daily_avg_passengers")
    landing.add(
        "monthly_ridership",
        [dict(zip(columns, figure[3:])) for figure in reference_ridership(folder)],
    )
    report_figures_sql = f"SELECT fiscal_year, line_name, total_passengers FROM ({ingestion_sql.REPORT_FIGURES})"
    landing.add("fiscal_ridership", run_sql(report_figures_sql, folder).to_pylist())
    assert_matches_sql(
        warehouse.monthly_refresh(spark, folder),
        warehouse_sql.LINE_COMPARISON,
        landing.path,
    )


HTML_FRAGMENTS = [
    *(
        "<table>",
        "<TABLE border=1>",
        "</table>",
        "<tr>",
        "<tr>",
        "</tr>",
        "<td>",
        "<td>",
        "</td>",
        "</TH>",
    ),
    *(
        '<th title="a > b">',
        "<b>",
        "</b>",
        "<br>",
        "<!-- <td> -->",
        "<script>'<td>'</script>",
        "<style>a{}</style>",
    ),
    *("1", " x ", "&nbsp;", "&lt;td&gt;", "a < b", "\n"),
]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40))
def test_parse_tables_matches_reference_on_random_markup(fragments):
    html = "<table><tr><td>" + "".join(fragments)
    assert parse_tables(html) == ReferenceTableParser(html).tables


@pytest.mark.parametrize(
    "ending", ["<td cla", '<td title="x', "<!-- <td>2", "<script><td>2", "</"]
)
def test_truncated_markup_adds_no_text(ending):
    assert "".join(parse_tables("<table><tr><td>1" + ending)[0][0]) == "1"


@pytest.mark.parametrize(
    "junk", ["<a ", "<a b='", "<!--", "<script ", "<", "&#" + "9" * 5000]
)
def test_pathological_html_is_parsed_in_single_pass(junk):
    assert (
        parse_tables("<table><tr><td>1<td>" + junk * (300_000 // len(junk)))[0][0][0]
        == "1"
    )
