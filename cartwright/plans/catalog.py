"""Look up jobs by name across the job modules."""

from __future__ import annotations

import importlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

JOB_MODULES = (
    "cartwright.plans.cleaning",
    "cartwright.plans.sales",
    "cartwright.plans.discounts",
    "cartwright.plans.inventory",
    "cartwright.plans.audit",
    "cartwright.plans.quality",
    "cartwright.plans.analytics",
    "cartwright.plans.storage",
    "cartwright.plans.incremental",
    "cartwright.plans.models",
    "cartwright.plans.runs",
    "cartwright.plans.lasting",
    "cartwright.streaming.jobs",
)

Job = Callable[[SparkSession, str], DataFrame]


def find_job(name: str) -> Job:
    """The job function called ``name`` in one of the job modules."""
    for module_name in JOB_MODULES:
        module = importlib.import_module(module_name)
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise KeyError(name)
