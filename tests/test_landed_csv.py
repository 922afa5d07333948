"""CSV files in pieces against reading them character by character. Their contents are made up."""

from __future__ import annotations

import os
import random

import pytest
from aerolake.sources.landed_csv import first_line_end, split_records


def test_unclosed_quotes_and_line_ends():
    assert list(split_records('a,b\n1,"open\n2,3\n')) == [("a,b", ["a", "b"]), ('1,"open\n2,3\n', None)]
    assert list(split_records('"",\n\n,x')) == [('"",', ["", None]), (",x", [None, "x"])]
    assert first_line_end(b'x"\n"y\nz', False) == 6 and first_line_end(b'x\n"y\nz', True) == 5
    assert first_line_end(b'""\na', False) == 3 and first_line_end(b"none", True) == -1
