import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lpad

from txrisk.llm.words import CHUNK_BYTES, with_arrow_batch_limit, iter_chunk_slices


@pytest.mark.parametrize(
    "lengths, sizes",
    [
        ([], []),
        ([0], [1]),
        ([9] * 11, [11]),
        ([9] * 33, [11, 11, 11]),
        ([9, 5000, 9], [1, 2]),
    ],
    ids=["none", "blank", "just over", "several", "one very long"],
)
def test_chunks_are_balanced_and_cover_each_text_once(lengths, sizes):
    texts = pa.array(["x" * length for length in lengths], pa.string())
    chunks = [
        texts[chunk_slice].to_pylist()
        for chunk_slice in iter_chunk_slices(texts, size=100)
    ]
    assert list(map(len, chunks)) == sizes and sum(chunks, []) == texts.to_pylist()


@pytest.mark.parametrize("chosen", [None, 2**20])
def test_arrow_batch_limit_defaults_to_chunk_bytes_unless_set_in_session(spark, chosen):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", chosen)
    texts = with_arrow_batch_limit(
        session.range(200, numPartitions=1).select(
            lpad("id", 100_000, "x").alias("text")
        )
    )
    batch_sizes = texts.mapInArrow(
        lambda batches: (pa.record_batch({"size": [b.nbytes]}) for b in batches),
        "size long",
    )
    assert batch_sizes.agg(F.max("size")).first()[0] == pytest.approx(
        chosen or CHUNK_BYTES, abs=100_000
    )
    assert session.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) == (
        chosen and str(chosen)
    )
