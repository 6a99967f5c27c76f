"""Deterministic, size-limited document samples for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from pulsegrid.functions.expressions import deterministic_rand
from pulsegrid.sources.storage import checkpoint


def sample_documents(df: DataFrame, max_rows: int, salt: str, seed: int) -> DataFrame:
    """Sample up to `max_rows` rows, independent of file layout. `doc_id` must be unique."""
    return df.orderBy(deterministic_rand(col("doc_id"), salt, seed), "doc_id").limit(
        max_rows
    )


def join_texts(sample: DataFrame, documents: DataFrame) -> DataFrame:
    """Join the full `text` onto the sample, whose bounded size makes it safe to broadcast."""
    return documents.select("doc_id", "text").join(
        broadcast(checkpoint(sample)), "doc_id"
    )
