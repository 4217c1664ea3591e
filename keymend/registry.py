"""Query registry used by the CLI and tests to look up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from keymend.plans.addresses import queries as addresses
from keymend.plans.directory import queries as directory
from keymend.plans.groups import queries as groups
from keymend.plans.ledger import queries as ledger
from keymend.plans.logins import queries as logins
from keymend.plans.recipes import changing, converting, joining, selecting
from keymend.streaming import queries as streams

Query = Callable[..., DataFrame]

_QUERY_MODULES = (
    *(ledger, addresses, directory, groups, logins, streams),
    *(selecting, joining, changing, converting),
)


def all_queries() -> dict[str, Query]:
    """Return all public query functions by name. Each takes a session and a folder of extracts."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
