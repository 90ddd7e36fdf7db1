"""Read annual report files and decode them into one row per page."""

import io
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index
from pyspark.sql.pandas.types import to_arrow_schema

from railgauge.operators.columns import create_small_dataframe
from railgauge.sources.folders import Folder
from railgauge.sources.schemas import get_schema

REPORT_SUFFIX = ".pdf"
_PAGES_PER_BATCH = 256
_MAX_ROW_BYTES = 2_000_000_000


class DecodedPage(NamedTuple):
    """A decoded page's text and tables. Each table is a list of rows of cells, with the header row first."""

    text: str | None
    grids: list[list[list[str | None] | None] | None] | None


Decoder = Callable[[bytes], Iterable[DecodedPage]]


def decode_pdf(content: bytes) -> Iterator[DecodedPage]:
    """Extract the text and tables of each PDF page. Requires the optional ``pdfplumber`` package on executors."""
    try:
        import pdfplumber
    except ImportError as error:
        raise ImportError(
            "Decoding PDF files needs pdfplumber: install railgauge[pdf]"
        ) from error

    with pdfplumber.open(io.BytesIO(content)) as document:
        for page in document.pages:
            yield DecodedPage(page.extract_text(), page.extract_tables())


def read_report_files(
    spark: SparkSession, folder: str, most_bytes: int = _MAX_ROW_BYTES
) -> DataFrame:
    """Return the name and binary content of every report in a folder, including hidden and empty files.

    A file too large for a Spark row gets null content, so it fails on its own instead of failing the whole scan.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{REPORT_SUFFIX}")
        .load(folder)
    )
    file_name_col = substring_index("path", "/", -1).alias("source_file")
    scanned_df = files_df.where(col("length").between(1, most_bytes)).select(
        file_name_col, "content"
    )

    # Spark's file sources skip empty files and files whose names they treat as hidden.
    reports_dir = Folder(spark, folder)
    file_names = [
        (file_name,)
        for file_name in reports_dir.suffixes()
        if file_name.endswith(REPORT_SUFFIX)
    ]
    skipped_df = create_small_dataframe(spark, file_names, "source_file string").join(
        scanned_df, "source_file", "left_anti"
    )
    return scanned_df.unionByName(
        _read_files_in_tasks(skipped_df, reports_dir.uri(), most_bytes)
    )


def _read_files_in_tasks(
    files_df: DataFrame, folder_uri: str, most_bytes: int
) -> DataFrame:
    """Read the listed files on executors, one per Arrow batch. Unreadable or oversized files get null content."""

    def read_file(file_name: str) -> Iterator[bytes | None]:
        try:
            fs, root = pyarrow.fs.FileSystem.from_uri(folder_uri)
            if (
                fs.get_file_info(f"{root}/{file_name}").type
                != pyarrow.fs.FileType.Directory
            ):
                with fs.open_input_file(f"{root}/{file_name}") as file:
                    yield file.read() if file.size() <= most_bytes else None
        except (OSError, pa.ArrowInvalid):
            yield None

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name in (
            name for batch in batches for name in batch["source_file"].to_pylist()
        ):
            for content in read_file(file_name):
                yield pa.record_batch(
                    {
                        "source_file": [file_name],
                        "content": pa.array([content], pa.binary()),
                    }
                )

    return files_df.mapInArrow(read_partition, "source_file string, content binary")


def decode_report_files(files_df: DataFrame, decoder: Decoder) -> DataFrame:
    """Decode files into rows of the ``report_pages`` table.

    If decoding a file fails, the pages read so far are kept, followed by a row with the error message.
    """
    schema = get_schema("report_pages")
    arrow_schema = to_arrow_schema(schema)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (
            page
            for batch in batches
            for file_name, content in zip(batch["source_file"], batch["content"])
            for page in _decode_pages(file_name.as_py(), content.as_py(), decoder)
        )
        while chunk := list(islice(pages, _PAGES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return files_df.select("source_file", "content").mapInArrow(
        decode_partition, schema
    )


def _decode_pages(
    file_name: str, content: bytes | None, decoder: Decoder
) -> Iterator[dict]:
    page_num = 1
    try:
        if content is None:
            raise ValueError("file is too large or cannot be opened")
        for text, grids in decoder(content):
            yield {
                "source_file": file_name,
                "page_num": page_num,
                "page_text": text,
                "grids": grids,
            }
            page_num += 1
    except (ImportError, MemoryError):
        # These indicate a problem with the executor environment rather than a corrupt file.
        raise
    except Exception as error:
        yield {"source_file": file_name, "page_num": page_num, "read_error": str(error)}
