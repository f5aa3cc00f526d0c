import pytest

from tests.comparing import read_table_records


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str | None]:
    return {
        row["doc_id"]: row["text"]
        for row in read_table_records(sample_dir, "documents")
    }
