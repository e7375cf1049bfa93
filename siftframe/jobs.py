"""Discovery and introspection of the built-in jobs."""

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from siftframe.plans import (
    acquisition,
    charts,
    estimates,
    exploration,
    extracts,
    homes,
    inspection,
    preparation,
    profiles,
    questions,
    repairs,
    segments,
    summaries,
)
from siftframe.streaming import gaps, sales
from siftframe.streaming import segments as streamed_segments

Job = Callable[..., DataFrame]

# In workflow order: ingest, inspect, clean, prepare, explore, segment, then the streaming equivalents.
JOB_MODULES = (
    acquisition,
    extracts,
    inspection,
    profiles,
    estimates,
    homes,
    repairs,
    preparation,
    summaries,
    questions,
    charts,
    exploration,
    segments,
    sales,
    gaps,
    streamed_segments,
)


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return the jobs defined in ``modules``, keyed by name.

    A job is a public function that takes ``spark``, ``data_dir``, optionally ``output_dir``, and keyword-only options.
    """
    signatures = (["spark", "data_dir"], ["spark", "data_dir", "output_dir"])
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if [
            param
            for param in inspect.signature(function).parameters
            if param not in get_job_options(function)
        ]
        in signatures
    }


def get_job_options(job: Job) -> dict[str, object]:
    """Return the job's options (its keyword-only parameters) and their defaults."""
    return dict(job.__kwdefaults__ or {})


def has_output_dir(job: Job) -> bool:
    return "output_dir" in inspect.signature(job).parameters


def get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]
