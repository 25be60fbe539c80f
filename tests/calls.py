"""Test spy for recording the function calls a job makes."""

from types import ModuleType

import pytest


def spy_on(monkeypatch: pytest.MonkeyPatch, module: ModuleType, name: str) -> list:
    """Patch a module's function and return a list that records the result of every call."""
    original, results = getattr(module, name), []

    def wrapper(*args):
        results.append(original(*args))
        return results[-1]

    monkeypatch.setattr(module, name, wrapper)
    return results
