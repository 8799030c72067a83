"""tideway: Spark jobs for marketing and revenue analytics of a multi-brand shipping business.

The package turns raw tracking feeds, the application database, the revenue
ledger and advertising reports into published tables: unified web events,
first-touch attribution with lifetime value, spend beside funnels, partner
attribution of revenue and finance KPIs. Every job is a DataFrame plan that
Spark distributes; see README.md.
"""

from __future__ import annotations

import os

__all__ = ["sql_statement"]


def sql_statement(name: str) -> str:
    """Plain-SQL statement of what a job returns, kept beside the job's code.

    Used by the test suite to check the Spark plans against an independent
    formulation over the same landed tables.
    """
    import importlib
    import pkgutil

    here = os.path.dirname(__file__)
    for sub in ("plans", "streaming"):
        path = os.path.join(here, sub, f"{name}.sql")
        if os.path.exists(path):
            with open(path) as f:
                return f.read()
        for info in pkgutil.iter_modules([os.path.join(here, sub)]):
            if info.name.endswith("_sql"):
                module = importlib.import_module(f"tideway.{sub}.{info.name}")
                if hasattr(module, name.upper()):
                    return getattr(module, name.upper())
    raise KeyError(name)
