"""Tests that training rows are stored compressed and aggregated one block at a time."""

import numpy as np

from covercast.models.blocks import as_matrix, in_batches, sum_over_blocks


def test_wide_samples_are_compressed_without_losing_rows(spark, monkeypatch):
    monkeypatch.setattr("covercast.models.blocks.FAN_IN", 2)
    df = spark.range(0, 30_000, 1, 3).selectExpr(
        "id", *(f"id div 300 x{n}" for n in range(40))
    )

    def compute_block_stats(block):
        return [np.array(len(block)), as_matrix(block).sum(axis=0)]

    with in_batches(df, df.columns, 2, seed=1) as batches:
        sizes, sums = zip(
            *(sum_over_blocks(batch, compute_block_stats) for batch in batches)
        )
    assert sum(sizes) < 30_000 * 41 * 4 / 10
    assert sum(sums).tolist() == [sum(range(30_000)), *[300 * sum(range(100))] * 40]
