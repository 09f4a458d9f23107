"""Simulate a worst-case job failure: after a step is written but before it is published."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from topicmill.storage import files


@contextmanager
def stopped_at_step(nth: int = 1) -> Iterator[None]:
    """Inject a failure when the block tries to publish its ``nth`` step, and assert that the block raises it."""
    original_publish = files.publish_line
    attempts = []

    def publish_or_fail(*args) -> None:
        attempts.append(args)
        if len(attempts) >= nth:
            raise RuntimeError("stopped on purpose")
        original_publish(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(files, "publish_line", publish_or_fail)
        yield
