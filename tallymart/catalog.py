"""Registry of commands that can be run by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallymart.jobs import (
    build,
    csv_loads,
    customer_changes,
    deliveries,
    invoices,
    publishing,
    suite,
    summaries,
)
from tallymart.models import (
    anomalies,
    clusters,
    customer_outlook,
    discounts,
    forecasts,
    recommendations,
)
from tallymart.plans import queries
from tallymart.streaming import billing, sales

Command = Callable[..., DataFrame]

_MODULES = {
    "Reports and audits": (queries,),
    "Batch jobs": (
        build,
        csv_loads,
        deliveries,
        invoices,
        customer_changes,
        summaries,
        publishing,
        suite,
    ),
    "Streams": (sales, billing),
    "Models": (
        forecasts,
        customer_outlook,
        clusters,
        recommendations,
        discounts,
        anomalies,
    ),
}


def commands_by_topic() -> dict[str, dict[str, Command]]:
    """Return the public functions whose first parameters are `spark` and `source`, keyed by topic and name."""
    return {
        topic: {
            name: function
            for module in modules
            for name, function in vars(module).items()
            if inspect.isfunction(function)
            and not name.startswith("_")
            and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
        }
        for topic, modules in _MODULES.items()
    }


def commands() -> dict[str, Command]:
    """Return all commands, keyed by name."""
    return {
        name: command
        for topic in commands_by_topic().values()
        for name, command in topic.items()
    }
