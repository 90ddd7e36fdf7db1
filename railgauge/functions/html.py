"""Extract the tables of an HTML page into a nested column.

Parsing nested tables requires a stack, which SQL expressions lack, so this step runs as a Python Arrow UDF.
"""

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8, when
from pyspark.sql.pandas.types import from_arrow_type

MIN_BODY_CELLS = 2

_STRING_LIST_TYPE = pa.list_(pa.string())
_BODY_TYPE = pa.list_(pa.struct({"row_idx": pa.int32(), "cells": _STRING_LIST_TYPE}))
_TABLES_TYPE = pa.list_(pa.struct({"headers": _STRING_LIST_TYPE, "body": _BODY_TYPE}))

_MARKUP_PATTERN = re.compile(
    r"""
      <!--.*?(?:-->|\Z)                                                   # a comment
    | <(script|style)(?=[\s/>]).*?(?:</\1\s*>|\Z)                         # code, which holds no markup
    | <(/?[a-z][^\s/>]*+)(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+(?:>|\Z)  # a tag; quoted values may hold ">"
    | <[!?/][^>]*+(?:>|\Z)                                                # a declaration
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)


def parse_tables(page: str) -> list[list[list[str]]]:
    """Parse a page's tables in opening-tag order, each as a list of rows of cell strings.

    Rows, cells and text belong to the innermost table. An unclosed cell or row ends at the next one, or at
    the end of its table or the page. The text fragments in a cell are stripped and concatenated.
    """
    tables, stack = [], []
    table, row, in_cell = None, None, False
    parts = _MARKUP_PATTERN.split(page)
    for tag, text in zip(parts[2::3], parts[3::3]):
        match tag and tag.lower():
            case "td" | "th" if row is not None:
                row.append("")
                in_cell = True
            case "/td" | "/th":
                in_cell = False
            case "tr" if table is not None:
                row, in_cell = [], False
                table.append(row)
            case "/tr":
                row, in_cell = None, False
            case "table":
                stack.append((table, row, in_cell))
                table, row, in_cell = [], None, False
                tables.append(table)
            case "/table" if stack:
                table, row, in_cell = stack.pop()
        if in_cell and text:
            row[-1] += _safe_unescape(text).strip()
    return tables


def _safe_unescape(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A numeric entity with thousands of digits exceeds Python's integer string conversion limit.
        return text


def _split_header_and_body(
    table: list[list[str]],
) -> tuple[list[str], list[tuple[int, list[str]]]]:
    nonempty_rows = [(row_idx, cells) for row_idx, cells in enumerate(table) if cells]
    return (nonempty_rows[0][1] if nonempty_rows else []), [
        row for row in nonempty_rows[1:] if len(row[1]) >= MIN_BODY_CELLS
    ]


def _parse_html_batch(pages: pa.Array) -> pa.Array:
    tables = [
        [_split_header_and_body(table) for table in parse_tables(page or "")]
        for page in pages.to_pylist()
    ]
    return pa.array(tables, _TABLES_TYPE)


def extract_html_tables(html: Column) -> Column:
    """Extract a page's tables, each with ``headers`` (the first non-empty row) and ``body`` rows.

    Pages without a table are replaced with null, so their HTML is not sent to the Python worker.
    """
    html_with_tables = when(html.rlike("(?i)<table"), make_valid_utf8(html))
    return arrow_udf(_parse_html_batch, from_arrow_type(_TABLES_TYPE))(html_with_tables)
