"""Discovery of the batch and streaming jobs that can be run by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from airside import analytics, learning, plans, streaming
from airside.streaming.base import StreamJob


def discover_jobs() -> dict[str, Callable]:
    """Return the public functions in the job packages that take ``spark`` first and return a DataFrame."""
    return {
        name: function
        for name, function in _iter_definitions(inspect.isfunction)
        if _is_job(function)
    }


def discover_streams() -> dict[str, type[StreamJob]]:
    """Return the concrete ``StreamJob`` subclasses, keyed by name."""
    classes = _iter_definitions(inspect.isclass)
    return {
        name: cls
        for name, cls in classes
        if issubclass(cls, StreamJob) and not inspect.isabstract(cls)
    }


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:1] == ["spark"]
        and signature.return_annotation is DataFrame
    )


def _iter_definitions(
    predicate: Callable[[object], bool],
) -> Iterator[tuple[str, Callable]]:
    for package in (plans, streaming, analytics, learning):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, member in inspect.getmembers(
                importlib.import_module(module.name), predicate
            ):
                if member.__module__ == module.name and not name.startswith("_"):
                    yield name, member
