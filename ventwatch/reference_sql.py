"""Reference SQL (DuckDB dialect) stating what some queries return.

Each query's SQL is a ``.sql`` file in ``ventwatch/sql/`` named after the
query; it reads the landed tables as views named ``messages``,
``table_catalog``, ``subscriptions``, ``register_polls``, ``register_map``
and ``tagged_rows``.  The tests compare the Spark jobs with these.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"


COMMON_VIEWS = "common_views.sql.part"
STORE_VIEWS = "store_views.sql.part"


def all_sql() -> dict[str, str]:
    """Query name to SQL text, for every reference SQL file.

    Files may start with ``{common}``, which stands for the shared views in
    ``common_views.sql.part`` (distinct messages, routing, the strict decode
    and one row per metric), or ``{store}``, which adds the views of
    ``store_views.sql.part`` (validation, table naming, declarations, the
    catalog, readings and sensor_data).  ``{decode_registers}`` stands for the
    body of that query's SQL.
    """
    if not SQL_DIR.is_dir():
        return {}
    common = (SQL_DIR / COMMON_VIEWS).read_text().strip()
    store = (SQL_DIR / STORE_VIEWS).read_text().strip().replace("{common}", common)
    texts = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
    out = {}
    for name, text in texts.items():
        text = text.replace("{store}", store).replace("{common}", common)
        text = text.replace("{decode_registers}", texts.get("decode_registers", ""))
        out[name] = text
    return out
