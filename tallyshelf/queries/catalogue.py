"""Registry of predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyshelf.queries import (
    books,
    deliveries,
    exports,
    jobs,
    products,
    sales,
    songs,
    streams,
    tables,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (
        books,
        sales,
        songs,
        products,
        deliveries,
        jobs,
        exports,
        streams,
        tables,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
