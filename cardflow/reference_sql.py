"""Reference SQL (DuckDB dialect) stating what each query returns.

Each query with a reference has its own ``<name>.sql`` file beside the
module that implements it. Queries that read the layers use the views
``bronze`` and ``silver`` defined in ``operators/layers.sql``; the loader
prefixes those definitions so the text runs over the input tables alone
(``card_txns``, ``landing_files``, ``recon_results``, ``table_files``).
The tests run it in DuckDB and compare the rows with the Spark result.
"""

from __future__ import annotations

import re
from pathlib import Path

_ROOT = Path(__file__).parent
_LAYERS = _ROOT / "operators" / "layers.sql"


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def reference_files() -> dict[str, Path]:
    """Query name to its reference SQL file."""
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql")) if p != _LAYERS}


def reference_sql(name: str) -> str:
    """Self-contained reference SQL of query ``name``."""
    body = _strip_comments(reference_files()[name].read_text()).strip().rstrip(";")
    if not re.search(r"\b(bronze|silver)\b", body):
        return body
    layers = _strip_comments(_LAYERS.read_text()).strip()
    if re.match(r"(?is)^with\b", body):
        return layers + ",\n" + re.sub(r"(?is)^with\b", "", body, count=1)
    return layers + "\n" + body


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in reference_files()}
