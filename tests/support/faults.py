"""Fault injection for table writes."""

from __future__ import annotations

from contextlib import contextmanager

import pytest

from carepace.sources.warehouse import Table


@contextmanager
def stopping_before_write_to(table_name: str):
    """Inject a failure just before a write to ``table_name`` and assert that the block raises it."""
    original_save = Table._save

    def save_or_raise(table: Table, *args) -> None:
        if table.spec.name == table_name:
            raise RuntimeError("stopped for the test")
        original_save(table, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(Table, "_save", save_or_raise)
        yield
