"""Look up jobs and their SQL statements by name."""

from __future__ import annotations

import importlib
import os
import pkgutil

_HERE = os.path.dirname(os.path.abspath(__file__))


def job(name: str):
    """The job function called ``name`` in one of the plan modules."""
    import sponsorlab.plans as plans
    for mod in pkgutil.iter_modules(plans.__path__):
        if mod.name == "catalog":
            continue
        m = importlib.import_module(f"sponsorlab.plans.{mod.name}")
        fn = getattr(m, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == m.__name__:
            return fn
    raise KeyError(name)


def sql_statements() -> dict[str, str]:
    """Every ``<job>.sql`` beside the plan modules, keyed by job name."""
    out = {}
    for fname in sorted(os.listdir(_HERE)):
        if fname.endswith(".sql"):
            with open(os.path.join(_HERE, fname), encoding="utf-8") as fh:
                out[fname[:-4]] = fh.read()
    return out
