"""Independent DuckDB statements of what many queries return, used to test the Spark jobs.

Each ``<query>.sql`` file sits beside the code of its query. Files that start
with ``-- uses: floor_chain`` are the final SELECT over the common CTEs of
``plans/floor_chain.sql`` (jobs, candidates, chosen objects, records, ladders,
slots and entries); ``chosen=<cte>`` on that line picks the objects that feed
the ladders, by default each scope's latest. Tables are DuckDB views named after the input tables.
"""

from __future__ import annotations

from pathlib import Path

from floorline.functions.columns import _DIGITS_FROM, _DIGITS_TO

_ROOT = Path(__file__).resolve().parent
_CHAIN = "floor_chain"


def _fill(text: str) -> str:
    # The non-ASCII decimal digits and their values come from the same Unicode rule the library uses.
    return text.replace("{NON_ASCII_DIGITS}", _DIGITS_FROM).replace("{DIGIT_VALUES}", _DIGITS_TO)


def sql_statements() -> dict[str, str]:
    """Every bundled statement, keyed by the query it states."""
    files = {p.stem: p for p in _ROOT.rglob("*.sql")}
    chain = files.pop(_CHAIN).read_text(encoding="utf-8")
    out = {}
    for name, path in sorted(files.items()):
        text = path.read_text(encoding="utf-8")
        first = text.splitlines()[0] if text else ""
        if first.startswith(f"-- uses: {_CHAIN}"):
            # An optional 'chosen=<cte>' picks which objects feed the ladders (default: the latest).
            chosen = first.split("chosen=", 1)[1].strip() if "chosen=" in first else "latest"
            text = chain.rstrip().rstrip(",").replace("{CHOSEN}", chosen) + "\n" + text
        out[name] = _fill(text)
    return out
