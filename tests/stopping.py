"""Fault injection that crashes a job after it writes a change but before it commits."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from matinee.sources import files


class SimulatedCrash(Exception):
    pass


@contextmanager
def stopping_at_commit(commit_number: int):
    """Simulate a crash at the given table commit (1-based) and assert that the block fails with it."""
    create_text = files.create_text
    commit_counter = count(1)

    def create_text_or_crash(*args):
        if next(commit_counter) == commit_number:
            raise SimulatedCrash("stopped by the test")
        create_text(*args)

    with patch.object(files, "create_text", create_text_or_crash):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped by the test"
        ):
            yield
