import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_texts(data_dir) -> dict[int, str]:
    documents = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(
        zip(
            documents["doc_id"].to_pylist(), documents["text"].fill_null("").to_pylist()
        )
    )
