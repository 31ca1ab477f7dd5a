import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import get_tokenizer_path


@pytest.fixture(scope="session")
def sample_texts(sample_warehouse):
    """Return the sample documents as (doc_id, text) tuples."""
    table = pq.read_table(f"{sample_warehouse}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def library():
    return Tokenizer.from_file(get_tokenizer_path())
