"""Tests that batch slicing preserves rows and storing a DataFrame restores the session config."""

import pyarrow as pa

from covercast.llm.tasks import SLICE_BYTES, prefer_small_batches, slice_batches, store

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_slices_respect_byte_limit_except_for_oversized_rows():
    texts = [b"x" * size for size in (*[1000] * 900, 3 * SLICE_BYTES, 0, 5)]
    slices = list(slice_batches([pa.array(texts), pa.array([], pa.binary())]))
    assert [text for batch in slices for text in batch.to_pylist()] == texts
    assert all(len(batch) == 1 or 0 < batch.nbytes <= SLICE_BYTES for batch in slices)


def test_store_restores_session_config(spark, set_conf):
    set_conf(BATCH_BYTES_CONF, "32m")
    assert store(spark.range(5).repartition(2), "numbers").count() == 5
    assert spark.conf.get(BATCH_BYTES_CONF) == "32m"


def test_prefer_small_batches_applies_only_when_batch_size_is_unset(spark):
    session = spark.newSession()
    store(session.range(5), "numbers")
    assert session.conf.get(BATCH_BYTES_CONF, None) is None
    prefer_small_batches(session)
    assert session.conf.get(BATCH_BYTES_CONF) == "4m"
    session.conf.set(BATCH_BYTES_CONF, "32m")
    prefer_small_batches(session)
    assert session.conf.get(BATCH_BYTES_CONF) == "32m"
