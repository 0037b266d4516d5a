"""SQL statements of what the exact analyses return.

Each ``<name>.sql`` file beside an analysis states, in plain SQL over the
stored tables (``monitor_flow_action``, ``monitor_camera_info``,
``area_info``, ``task``, ``pass_messages``), the rows the job of the same name
in ``roadlens.plans.jobs`` returns. The statements are written for DuckDB and
serve as an independent check of the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent.parent
_FOLDERS = ("operators", "plans", "streaming")


def expected_sql() -> dict[str, str]:
    """Query name -> SQL text, for every analysis that has one."""
    out = {}
    for folder in _FOLDERS:
        for path in sorted((_PACKAGE / folder).glob("*.sql")):
            out[path.stem] = path.read_text()
    return out
