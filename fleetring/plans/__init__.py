"""Ready-to-run jobs over a folder of input tables.

Each plan is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Plans that persist
tables also take ``out_dir``; without it they write to a scratch folder that is deleted when the
application exits. The input folder is never modified.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

TOPICS = ("store", "loading", "live", "series", "states", "health", "learning", "steps")


def get_topic_plans(topic: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the plans defined in one of the ``TOPICS`` modules, keyed by name."""
    module = import_module(f"{__name__}.{topic}")
    return {
        name: plan
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: plan for topic in TOPICS for name, plan in get_topic_plans(topic).items()
    }
