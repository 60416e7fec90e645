"""Reference SQL (DuckDB dialect) stating what each report returns.

Each ``<name>.sql`` beside this module is one SELECT over the input tables,
registered as views under their names.  ``{{other}}`` includes another file as
a parenthesised subquery and ``${param}`` substitutes a parameter, so shared
definitions such as the cohort are written once.  Tests run these statements
in DuckDB and compare the rows with the Spark reports.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")
_PARAM = re.compile(r"\$\{(\w+)\}")

DEFAULT_PARAMS = {"threshold": "100", "n": "1000", "seed": "42", "bucket_rows": "100000", "zone": "UTC"}


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def reference_sql(name: str, **params) -> str:
    values = {**DEFAULT_PARAMS, **{k: str(v) for k, v in params.items()}}

    def expand(n: str, depth: int = 0) -> str:
        if depth > 20:
            raise ValueError(f"include cycle at {n}")
        text = (HERE / f"{n}.sql").read_text()
        text = _INCLUDE.sub(lambda m: "(" + expand(m.group(1), depth + 1) + ")", text)
        return text.strip().rstrip(";")

    sql = expand(name)
    return _PARAM.sub(lambda m: values[m.group(1)], sql)
