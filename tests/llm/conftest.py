"""Fixtures for sample documents and for batch and chunk sizes small enough to split every group."""

import pyarrow.parquet as pq
import pytest

from thermofleet.llm.chunks import CHUNK_SETTING

_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    CHUNK_SETTING: "4000",
}


@pytest.fixture(scope="session")
def sample_documents(sample) -> list[tuple[int, str | None]]:
    documents = pq.read_table(f"{sample}/documents.parquet")
    return list(zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()))


@pytest.fixture
def small_batches(spark):
    for key, value in _SMALL_BATCH_CONF.items():
        spark.conf.set(key, value)
    yield
    for key in _SMALL_BATCH_CONF:
        spark.conf.unset(key)
