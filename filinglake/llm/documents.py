"""The document join key, for operators that process narrow rows and then join back to the text."""

from pyspark.sql import DataFrame

DOCUMENT_KEY = ["doc", "variant"]


def select_with_document_key(docs: DataFrame, *expressions: str) -> DataFrame:
    """Select `DOCUMENT_KEY` and the given expressions from rows with `doc_id` and `text`.

    The key is never null and sorts documents by id, with null ids last. Different texts with the
    same id are separate documents, ordered by hash; rows with the same id and text share a key.
    """
    return docs.selectExpr(
        f"coalesce(CAST(doc_id AS BIGINT), {2**63 - 1}) AS doc",
        "xxhash64(text) AS variant",
        *expressions,
    )
