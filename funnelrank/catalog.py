"""Registry of the library's jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from funnelrank.plans.activation import identities, rules
from funnelrank.plans.exports import exporter, feeds, gated, ledger, production
from funnelrank.plans.ingest import jobs as ingest
from funnelrank.plans.learning import expansion, propensity, weights
from funnelrank.plans.monitoring import alerts, audience, inputs, uploads
from funnelrank.plans.reporting import bidding, tiers, traffic
from funnelrank.plans.scoring import history, snapshot
from funnelrank.plans.validation import audit, holdout
from funnelrank.streaming import jobs as streams

Job = Callable[..., DataFrame]

JOB_MODULES_BY_AREA = {
    "ingest": (ingest,),
    "scoring": (snapshot, history),
    "validation": (holdout, audit),
    "exports": (feeds, exporter, gated, ledger, production),
    "activation": (rules, identities),
    "reporting": (traffic, tiers, bidding),
    "monitoring": (inputs, audience, uploads, alerts),
    "learning": (propensity, weights, expansion),
    "streaming": (streams,),
}


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``modules`` with the signature ``(spark, data_dir, *, settings...)``."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and member.__module__ == module.__name__
        and inspect.getfullargspec(member).args == ["spark", "data_dir"]
    }


JOBS = discover_jobs(
    *(module for modules in JOB_MODULES_BY_AREA.values() for module in modules)
)
