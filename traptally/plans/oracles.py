"""DuckDB SQL stating what some jobs return, kept beside the jobs as ``<job>.sql``.

Each file is a self-contained query over views named after the tables. The
test suite runs a file in DuckDB and compares its rows with the Spark job's.
Batch jobs keep theirs in this folder, streaming jobs beside the streaming
code (stating the final table after every row has arrived).
"""

from __future__ import annotations

from pathlib import Path

_FOLDERS = [Path(__file__).parent, Path(__file__).parent.parent / "streaming"]


def oracle_queries() -> dict[str, str]:
    """Map of job name to its DuckDB SQL text."""
    return {p.stem: p.read_text() for folder in _FOLDERS for p in sorted(folder.glob("*.sql"))}
