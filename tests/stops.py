"""Fault injection: fail a job after its files are written but before they are committed."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from chaintally import files


@contextmanager
def fail_at_commit(number: int) -> Iterator[None]:
    """Inject a failure at commit `number` (1-based) and assert that the wrapped code raises it."""
    original_publish = files.publish_text
    commit_counter = count(1)

    def publish_or_fail(*args) -> None:
        if next(commit_counter) == number:
            raise OSError("stopped by the test")
        original_publish(*args)

    with patch.object(files, "publish_text", publish_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
