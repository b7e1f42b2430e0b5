"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ratewright.plans import (
    bonus_malus,
    builds,
    checks,
    claims,
    exploration,
    faults,
    feeds,
    layers,
    mart_reports,
    modelling,
    pricing,
    segments,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    builds,
    layers,
    exploration,
    mart_reports,
    segments,
    claims,
    bonus_malus,
    pricing,
    modelling,
    checks,
    faults,
    feeds,
    streams,
)

PLANS: dict[str, Plan] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
