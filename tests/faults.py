"""Fault injection helpers that make a job fail at a chosen point."""

from itertools import count
from pathlib import Path

import pytest


class InjectedError(Exception):
    """A failure injected by a test."""


def fail_on_call(
    monkeypatch: pytest.MonkeyPatch, target: object, name: str, *failing_calls: int
) -> list[tuple]:
    """Patch a function to raise :class:`InjectedError` on the given calls, numbered from 1.

    Return a list that records the positional arguments of every call.
    """
    original = getattr(target, name)
    call_counter = count(1)
    calls = []

    def wrapper(*args, **kwargs):
        calls.append(args)
        if next(call_counter) in failing_calls:
            raise InjectedError(name)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)
    return calls


def remove_last_commits(folder: str) -> None:
    """Delete the latest commit of each checkpoint under ``folder`` to simulate a crash between write and commit."""
    commit_dirs = list(Path(folder).rglob("checkpoint/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(int(path.name) for path in commit_dir.glob("[0-9]*"))
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
