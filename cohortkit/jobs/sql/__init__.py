"""DuckDB SQL stating what each job returns, one ``<job>.sql`` file per job.

The statements read the tables as views named after them (``consumers``,
``assignments``, ``delivery_orders``, ``order_feed``) and serve as an
independent check of the Spark jobs in the test suite.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def load_sql(name: str) -> str:
    """The SQL text of job ``name``.

    A file whose first line is ``-- uses: _base`` continues the shared
    definitions of ``_base.sql`` (its ``WITH`` list) and gets them prepended.
    """
    text = _read(name)
    first, _, rest = text.partition("\n")
    if first.startswith("-- uses: "):
        return _read(first[len("-- uses: "):].strip()) + rest
    return text


def available() -> list[str]:
    """Names of the jobs that have SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))
