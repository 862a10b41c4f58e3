"""Test which jobs a batch of revisions affects and which data is scanned to find them."""

from unittest.mock import patch

import pytest

from jobtriage.operators.facts import JobFactTables
from jobtriage.plans import fact_store
from jobtriage.plans.inputs import load_logs
from jobtriage.policy import Policy
from jobtriage.sources.upserts import UpsertTable
from tests.books import Book


@pytest.fixture(scope="module")
def second_batch(spark, tmp_path_factory):
    """Build a store whose second batch has a reassigned quote, an orphaned quote, a duplicate row and a null ID."""
    folder = tmp_path_factory.mktemp("batches")
    store = fact_store.FactStore(spark, str(folder / "facts"), Policy())
    first = Book().job(1).job(2).job(3).job(4).quote(1).quote(3).quote(4)
    reassigned_quote = {"quote_id": 1, "entity_revision": 2}
    second = Book().job(5).quote(2, **reassigned_quote).quote(2, **reassigned_quote)
    second.quote(None, quote_id=2, entity_revision=2).quote(4, quote_id=None)
    for version, builder in enumerate([first, second]):
        merged = store.merge(
            JobFactTables.of(load_logs(spark, builder.write(folder / str(version)))),
            version,
        )
    return store, merged


@pytest.mark.parametrize("bucketed_keys", [0, 100])
def test_bucket_pruning_applies_only_within_key_limit(
    second_batch, monkeypatch, bucketed_keys
):
    store, merged = second_batch
    monkeypatch.setattr(fact_store, "MAX_BUCKETED_KEYS", bucketed_keys)
    with patch.object(
        UpsertTable, "history", autospec=True, side_effect=UpsertTable.history
    ) as history_spy:
        affected = store.affected_by(merged)
    assert {"keys" in call.kwargs for call in history_spy.call_args_list} == {
        bucketed_keys > 0
    }
    assert sorted(row.job_id for row in affected.jobs.collect()) == [1, 2, 3, 5]
    revisions = affected.children.select("own_id", "entity_revision").collect()
    assert sorted(revisions) == [(1, 1), (1, 2), (2, 1), (2, 2)]


def test_child_history_lookup_skips_current_batch_files(second_batch):
    store, merged = second_batch
    materialized_batch = JobFactTables(
        merged.jobs, fact_store.materialize(merged.children)
    )
    with patch.object(
        fact_store, "materialize", wraps=fact_store.materialize
    ) as materialize_spy:
        store.affected_by(materialized_batch)
    input_files = "".join(materialize_spy.call_args_list[0].args[0].inputFiles())
    assert "child_facts/version-0000000000" in input_files
    assert "child_facts/version-0000000001" not in input_files
