"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wattledger.plans import curves, model, plants, prices, settlements

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (plants, prices, settlements, curves, model)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
