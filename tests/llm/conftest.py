import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def data_dir(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def stored_documents(data_dir) -> dict[int, dict]:
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}
