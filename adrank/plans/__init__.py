"""Jobs as lazy plans: the models, the publishing pipeline and the reports."""

from __future__ import annotations

import os
from string import Template

_HERE = os.path.dirname(__file__)
_FOLDERS = [_HERE, os.path.join(os.path.dirname(_HERE), "streaming")]


def expected_sql(name: str, **params) -> str:
    """The DuckDB statement of what plan ``name`` returns, with parameters filled in.

    The statements read the tables as views under their own names and serve
    as independent checks of the Spark plans.
    """
    for folder in _FOLDERS:
        path = os.path.join(folder, f"{name}.sql")
        if os.path.exists(path):
            with open(path, encoding="utf-8") as handle:
                return Template(handle.read()).substitute({k: str(v) for k, v in params.items()})
    raise FileNotFoundError(f"no expected-result statement named {name}")
