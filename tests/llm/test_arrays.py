import subprocess
import sys
from pathlib import Path

REPEATED_STEPS_SCRIPT = """
import resource
import numpy as np
from lendmart.llm.arrays import keep_freed_memory

keep_freed_memory()
before = resource.getrusage(resource.RUSAGE_SELF).ru_minflt
for _ in range(100):
    size = sum(array.nbytes for array in [np.ones(25_000) for _ in range(40)])
faults = resource.getrusage(resource.RUSAGE_SELF).ru_minflt - before
print(faults * resource.getpagesize() / size)
"""


def test_repeated_allocations_reuse_freed_memory():
    root = Path(__file__).parents[2]
    assert (
        float(
            subprocess.check_output(
                [sys.executable, "-c", REPEATED_STEPS_SCRIPT], cwd=root
            )
        )
        < 3
    )
