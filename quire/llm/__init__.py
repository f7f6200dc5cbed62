"""Operators that prepare text corpora for training language models."""

from quire.session import ship_with_tasks

ship_with_tasks(__name__)
