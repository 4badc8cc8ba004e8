import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, TABLES


@pytest.fixture(scope="session")
def empty_corpus(data_root, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in TABLES:
        schema = pq.read_schema(data_root / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="session")
def odd_corpus(data_root, tmp_path_factory):
    """Copy the smallest corpus, adding each edge-case text twice to both documents and pages."""
    corpus_dir = tmp_path_factory.mktemp("odd_corpus")
    edge_cases = list(enumerate(2 * EDGE_CASE_TEXTS, 10_000))
    extra_rows = {
        "documents": [{"doc_id": doc_id, "text": text} for doc_id, text in edge_cases],
        "pages": [{"page_id": page_id, "html": text} for page_id, text in edge_cases],
    }
    for name in TABLES:
        table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        extra_table = pa.Table.from_pylist(extra_rows.get(name, []), table.schema)
        pq.write_table(
            pa.concat_tables([table, extra_table]), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)
