import pytest
from pyspark.sql.functions import spark_partition_id

from tailback.llm import rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    texts_by_id,
    frame,
    with_edge_case_rows,
)


@pytest.mark.parametrize("broadcast_bytes", [0, rows.BROADCAST_BYTES])
def test_deduplicates_by_key_regardless_of_broadcast_threshold(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(rows, "BROADCAST_BYTES", broadcast_bytes)
    input_rows = with_edge_case_rows([(n % 40, f"text {n % 7}") for n in range(50)])
    deduped_df = rows.deduplicate_by_key(frame(spark, input_rows))
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert sorted(row[:2] for row in deduped_df.collect()) == list(
        texts_by_id(input_rows).items()
    )


def test_deduplication_keeps_unique_keys_in_original_partitions(spark):
    docs_df = spark.range(400, numPartitions=4).selectExpr(
        "greatest(id, 1) AS doc_id", "id AS text"
    )
    result = (
        rows.deduplicate_by_key(docs_df)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    partition_by_id = {row.doc_id: row.task for row in result if row.doc_id > 1}
    assert len(result) == 399 and partition_by_id == {
        n: n // 100 for n in range(2, 400)
    }
