"""Ship the code that runs inside Spark tasks along with the task itself.

Functions passed to ``mapInArrow`` are pickled on the driver.  By default a
function is pickled by reference to its module, so every executor would need
tallymatch installed.  Modules registered here are pickled by value instead,
which lets a job run on a cluster where only the driver has the package.
Installing the package on executors (or ``--py-files``) works as well.
"""

from __future__ import annotations

import sys


def ship_with_tasks(module_name: str) -> None:
    """Pickle the functions and classes of ``module_name`` by value."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
