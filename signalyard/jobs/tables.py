"""Jobs that synchronize keyed tables."""

from signalyard.sources.keyed import KeyedTable


def build_reverse_index(base: KeyedTable, index: KeyedTable) -> None:
    """Synchronize ``index`` with ``base``, which must contain the index's key columns.

    Only the difference is written: new entries are upserted and stale ones deleted, in one commit.
    Base rows with a null in any of those columns are not indexed.
    """
    key_columns = list(index.spec.key)
    expected = base.scan().select(*key_columns)
    existing = index.scan()
    index.upsert(
        expected.join(existing, key_columns, "left_anti"),
        delete=existing.join(expected, key_columns, "left_anti"),
    )
