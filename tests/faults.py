"""Helpers for injecting job failures and checking which data files were written."""

from pathlib import Path


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def inject_crash_once(
    monkeypatch, target, method_name: str, after_calls: int = 0
) -> None:
    """Patch a method to raise `SimulatedCrash` once, after `after_calls` normal calls."""
    original, calls = getattr(target, method_name), []

    def crash_once(*args, **kwargs):
        calls.append(None)
        if len(calls) == after_calls + 1:
            raise SimulatedCrash
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method_name, crash_once)


def files_by_partition(table) -> dict[str, set[str]]:
    """Map each partition value to its data file names. Every write generates new file names."""
    partition_dirs = Path(table.location.path).glob("*=*")
    return {
        d.name.split("=")[1]: {f.name for f in d.glob("*.parquet")}
        for d in partition_dirs
    }
