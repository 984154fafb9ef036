"""Independent DuckDB statements of what the jobs return.

Each ``.sql`` file in this folder is named for the job it states and runs
over the raw exports registered as views under their table names.  Shared
layers (silver GL, silver SL, the fact, the deposits reconciliation) are
written once as WITH-clause fragments and prefixed to the statements that
build on them.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

_HERE = Path(__file__).parent


def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def _fragment(spec: str) -> str:
    """``name`` or ``name[table=other]``: a fragment, optionally reading ``other`` in place of ``table``."""
    name, _, swap = spec.partition("[")
    text = _read(f"_{name}").strip()
    if swap:
        old, new = swap.rstrip("]").split("=")
        text = text.replace(f"FROM {old}", f"FROM {new}")
    return text


def compose(text: str) -> str:
    """Prefix a statement with the WITH-clause fragments named on its ``-- with:`` line."""
    first, _, rest = text.partition("\n")
    if not first.startswith("-- with:"):
        return text
    fragments = [_fragment(spec) for spec in first[len("-- with:"):].split()]
    body = rest.lstrip()
    if not body.upper().startswith("SELECT"):
        # The statement adds CTEs of its own: continue the WITH list.
        return "WITH " + ",\n".join(fragments) + ",\n" + body
    return "WITH " + ",\n".join(fragments) + "\n" + body


@lru_cache(maxsize=None)
def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL over the raw tables."""
    return {p.stem: compose(p.read_text()) for p in sorted(_HERE.glob("*.sql")) if not p.stem.startswith("_")}
