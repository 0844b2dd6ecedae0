"""Tests for the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa

from nearpass.llm.tasks import limit_arrow_batch_size

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_limits_arrow_batch_size(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    session = spark.newSession()
    limit_arrow_batch_size(session)
    texts = session.range(2_000, numPartitions=1).selectExpr(
        "rpad(string(id), 10000, 'x') AS text"
    )
    batch_sizes = [
        row.size for row in texts.mapInArrow(get_batch_sizes, "size long").collect()
    ]
    assert sum(batch_sizes) >= 20_000_000 and max(batch_sizes) < 5_000_000


def test_preserves_explicitly_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, "32m")
    limit_arrow_batch_size(session)
    assert session.conf.get(MAX_BATCH_BYTES_KEY) == "32m"
