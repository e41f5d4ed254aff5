"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` file is written against the landed tables registered as
views under their own names.  Every statement starts from the shared prefix
``_bars_base.sql`` (bronze, typed, valid, bars and gold).  Header lines adjust
it:

* ``-- uses: bands`` appends ``_bands_base.sql`` (Bollinger bands);
* ``-- uses: inputs`` appends the bands and ``_inputs_base.sql`` (mean volume,
  EMA, RSI, signals and each ticker's newest bar);
* ``-- landed: refresh`` reads the landed records plus the provider rows a
  refresh downloads (``_refresh_landed.sql``), optionally ``with symbol X``.

A body that starts with ',' continues the CTE list; otherwise it is the final
SELECT.  The test suite runs both engines and compares.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))


def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def load(name: str) -> str:
    """Full statement for one job."""
    lines = _read(name).strip().splitlines()
    headers = []
    while lines and lines[0].startswith("-- ") and ":" in lines[0]:
        headers.append(lines.pop(0)[3:].strip())
    body = "\n".join(lines).strip()
    base = _read("_bars_base").rstrip()
    for header in headers:
        key, _, value = header.partition(":")
        value = value.strip()
        if key == "landed" and value.startswith("refresh"):
            landed = _read("_refresh_landed").strip()
            if " with symbol " in value:
                symbol = value.split(" with symbol ", 1)[1].strip()
                landed = landed.replace("/* extra symbol */", f"UNION ALL SELECT '{symbol}'")
            base = base.replace("FROM price_lines", "FROM landed", 1)
            base = base.replace("WITH RECURSIVE bronze AS (", f"WITH RECURSIVE landed AS (\n{landed}\n),\nbronze AS (", 1)
        elif key == "uses" and value == "bands":
            base = base + "\n" + _read("_bands_base").strip()
        elif key == "uses" and value == "inputs":
            base = base + "\n" + _read("_bands_base").strip() + "\n" + _read("_inputs_base").strip()
    if not body.startswith(","):
        body = "\n" + body
    return base + body + "\n"
