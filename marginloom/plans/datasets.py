"""Named DataFrames that are built lazily and materialised only when shared by multiple consumers."""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marginloom.operators.staging import stage
from marginloom.session import run_in_parallel


def dataset(build: Callable[..., DataFrame]) -> property:
    """Declare a method of a ``Datasets`` class as a dataset."""
    return property(
        lambda self: self.resolve(build.__name__, partial(build, self)),
        doc=build.__doc__,
    )


class Datasets:
    """A thread-safe collection of datasets, each memoised on first access."""

    def __init__(self, spark: SparkSession, given: Mapping[str, DataFrame]) -> None:
        unknown_names = [name for name in given if not self.is_dataset(name)]
        if unknown_names:
            raise ValueError(f"no such dataset: {', '.join(unknown_names)}")
        self.spark = spark
        self._frames = dict(given)
        self._materialised = set(given)
        self._writers: dict[str, Callable[[DataFrame], DataFrame]] = {}
        self._locks: dict[str, threading.Lock] = defaultdict(threading.Lock)

    @classmethod
    def is_dataset(cls, name: str) -> bool:
        return isinstance(getattr(cls, name, None), property)

    def gather(self, *names: str) -> list[DataFrame]:
        """Resolve the named datasets in parallel and return them."""
        return run_in_parallel(
            self.spark, [partial(getattr, self, name) for name in names]
        )

    def share(self, *names: str) -> list[DataFrame]:
        """Return the named datasets, materialised once in the scratch directory for all subsequent consumers."""
        self.will_share(*names)
        return self.gather(*names)

    def will_share(self, *names: str) -> None:
        """Like ``share``, but defer materialising each dataset until it is accessed."""
        for name in names:
            self._writers.setdefault(name, partial(stage, name=name))

    def will_store(self, name: str, writer: Callable[[DataFrame], DataFrame]) -> None:
        """Register ``writer`` to write a dataset on next access. The DataFrame it returns replaces the dataset."""
        self._writers[name] = writer
        self._materialised.discard(name)

    def resolve(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the named dataset, building and materialising it first if needed."""
        with self._locks[name]:
            if name not in self._frames:
                self._frames[name] = build()
            if name in self._writers and name not in self._materialised:
                self._frames[name] = self._writers[name](self._frames[name])
                self._materialised.add(name)
            return self._frames[name]
