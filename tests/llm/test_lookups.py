from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jobtriage.llm import lookups
from jobtriage.operators import joins


@pytest.mark.parametrize("max_keys", [0, 10])
def test_lookup_join_with_and_without_key_filter(spark, scratch, monkeypatch, max_keys):
    monkeypatch.setattr(lookups, "MAX_FILTER_KEYS", max_keys)
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 5)
    df = spark.range(60).selectExpr(
        "nullif(id % 3, 2) AS `a.b`", "id AS key", "map(1, 2) AS entry"
    )
    lookup_table = scratch.store(spark.sql("SELECT 0L AS key, 20 AS copies"))
    result_df = lookups.with_lookup_struct(df, F.col("`a.b`"), lookup_table, "found")
    assert result_df.columns == [*df.columns, "found"]
    assert sorted((row.key, row.found) for row in result_df.collect()) == [
        (i, None if i % 3 else (0, 20)) for i in range(60)
    ]


@pytest.mark.parametrize("max_bytes", [0, 1 << 20])
def test_group_totals_with_and_without_broadcast(spark, monkeypatch, max_bytes):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", max_bytes)
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 2)
    df = spark.range(9).selectExpr("array(NULL, '', 'null')[id % 3] AS label", "id")
    totals = lookups.with_group_total(df, "label", "id", "total").collect()
    assert len(totals) == 9 and {(row.label, row.total) for row in totals} == {
        (None, 9),
        ("", 12),
        ("null", 15),
    }
