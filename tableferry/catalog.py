"""Registry of all jobs and queries by name, grouped by migration phase."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tableferry import streaming
from tableferry.plans import (
    assessment,
    audit,
    checks,
    exchange,
    identity,
    learning,
    loading,
    reporting,
    validation,
)

JOB_MODULES = (
    assessment,
    checks,
    loading,
    streaming,
    validation,
    audit,
    reporting,
    identity,
    learning,
    exchange,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}
