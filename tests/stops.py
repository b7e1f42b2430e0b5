"""Helpers for injecting failures into a running job and checking which files it modified."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest

INJECTED_FAILURE_MESSAGE = "stopped for the test"


@contextmanager
def stop_at(owner: type, method: str, marker: str) -> Iterator[None]:
    """Make ``method`` fail when its first argument contains ``marker``; expect the block to raise."""
    original = getattr(owner, method)

    def fail_on_marker(self, first_arg, *args, **kwargs):
        if marker in str(first_arg):
            raise InterruptedError(INJECTED_FAILURE_MESSAGE)
        return original(self, first_arg, *args, **kwargs)

    with mock.patch.object(owner, method, fail_on_marker), pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        yield


def get_file_mtimes(root_dir: str, marker: str) -> dict[Path, int]:
    """Return the mtime (ns) of each file under ``root_dir`` with ``marker`` in its relative path."""
    files = (path for path in Path(root_dir).rglob("*") if path.is_file())
    mtimes = {
        p: p.stat().st_mtime_ns for p in files if marker in str(p.relative_to(root_dir))
    }
    assert mtimes, f"No file under {root_dir} has {marker} in its path."
    return mtimes
