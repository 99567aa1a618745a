"""Fault injection that interrupts a job immediately before or after a commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from tallyshelf.storage import filesystem


class Stopped(Exception):
    pass


@contextmanager
def stop_at_commit(number: int, after: bool = False) -> Iterator[None]:
    """Raise ``Stopped`` at commit ``number`` (1-based) in this context, once its data is written."""
    create_text = filesystem.create_text
    commit_counter = count(1)

    def create_or_stop(*args) -> None:
        is_target_commit = next(commit_counter) == number
        if after or not is_target_commit:
            create_text(*args)
        if is_target_commit:
            raise Stopped("stopped for the test")

    with patch.object(filesystem, "create_text", create_or_stop):
        yield
