"""Simulate unpickling library code on an executor that does not have the package installed."""

import subprocess
import sys

from pyspark import cloudpickle

LOADER = (
    "import pickle, sys; sys.modules['widescore'] = None; pickle.load(sys.stdin.buffer)"
)


def get_unpickling_error(*objects: object) -> str | None:
    """Unpickle the objects in a subprocess that cannot import the package. Return stderr on failure, else None."""
    result = subprocess.run(
        [sys.executable, "-c", LOADER],
        input=cloudpickle.dumps(objects),
        capture_output=True,
    )
    return result.stderr.decode() if result.returncode else None
