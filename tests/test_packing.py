"""Check that rows shuffled as compressed columnar batches land in the same partitions as with a plain shuffle."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from halfstar.operators import packing
from tests.support import assert_rows_equal


@pytest.mark.parametrize("n_rows", [0, 500])
def test_repartition_packed_matches_plain_repartition_for_mixed_types(spark, n_rows):
    input_df = spark.range(0, n_rows, numPartitions=2).selectExpr(
        "nullif(id % 5, 0) AS block",
        "IF(id % 7 > 0, xxhash64(id % 7), NULL) AS user_id",
        "array(double('nan'), double('inf'), NULL, 0.1D)[id % 4] AS rating",
        "array('é', '', NULL)[id % 3] AS source",
        "array(int(id % 2), NULL) AS vector",
        "timestamp_seconds(id % 2) AS rated_at",
    )
    packed_df = packing.repartition_packed(input_df, 3, "block", "user_id")
    plain_df = input_df.repartition(3, "block")
    assert_rows_equal(
        *(df.withColumn("task", F.spark_partition_id()) for df in (packed_df, plain_df))
    )


def test_pack_batches_bounds_buffer_size_and_compresses_rows(monkeypatch):
    ids = range(30_000)
    table = pa.table(
        {
            "block": [n % 2 for n in ids],
            "user_id": [n % 300 for n in ids],
            "item_id": list(ids),
        }
    )
    monkeypatch.setattr(packing, "PACKED_BYTES", table.nbytes // 3)
    packed_batches = list(
        packing._pack_batches("block", "user_id", iter(table.to_batches(1000)))
    )
    assert [len(batch) for batch in packed_batches] == [2, 2, 2]
    assert sum(batch.nbytes for batch in packed_batches) < 3 * len(table)
    assert (
        pa.Table.from_batches(packing._unpack_batches(iter(packed_batches))).sort_by(
            "item_id"
        )
        == table
    )
