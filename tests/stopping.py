"""Fault injection helpers that simulate a crash partway through a job."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

STOP_MESSAGE = "stopped by the test"


@contextmanager
def stopped_at(
    owner: object, name: str, call: int = 1, part: Callable | None = None
) -> Iterator[None]:
    """Patch a function to raise on call number ``call`` and assert that the block fails with that error.

    If given, ``part`` selects the rows to write before raising, to simulate a partial write.
    """
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_failure(table, *args):
        if next(call_counter) != call:
            return original(table, *args)
        if part is not None:
            original(table, part(args[0]))
        raise RuntimeError(STOP_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=STOP_MESSAGE
    ):
        patch.setattr(owner, name, inject_failure)
        yield


def list_data_files(table) -> set[Path]:
    """Return a table's Parquet files. Every write produces new file names."""
    return set(Path(table.folder.path).rglob("*.parquet"))
