"""Jobs and reports, each a function of (spark, folder holding the stored tables).

Some queries have reference SQL beside their code (``<query>.sql`` in this folder and
in ``fleetline/streaming``), written for DuckDB over the same stored tables registered
as views; tests compare the Spark job with it.
"""

from __future__ import annotations

from pathlib import Path

_FOLDERS = [Path(__file__).parent, Path(__file__).parent.parent / "streaming"]


def reference_sql() -> dict[str, str]:
    """Reference SQL per query name, read from the ``.sql`` files beside the jobs."""
    return {p.stem: p.read_text() for folder in _FOLDERS for p in sorted(folder.glob("*.sql"))}
