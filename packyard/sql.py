"""The `.sql` files that state, for DuckDB, what the queries beside them return.

They read the extracts as tables of the same names. A file that builds on others names them in a
first line of the form `-- uses: first second`.
"""

from collections.abc import Sequence
from pathlib import Path

SQL_DIR = Path(__file__).parent
USES_DIRECTIVE = "-- uses:"


def load_sql(name: str, folders: Sequence[Path] = (SQL_DIR,)) -> str:
    """The statement in `<name>.sql`, with those it builds on put before it in a WITH clause."""
    path = next(
        (found for folder in folders for found in folder.rglob(f"{name}.sql")), None
    )
    if path is None:
        raise FileNotFoundError(f"{name}.sql")
    text = path.read_text(encoding="utf-8")
    if not text.startswith(USES_DIRECTIVE):
        return text
    header, statement = text.split("\n", 1)
    parts = [
        f"{used} AS (\n{load_sql(used, folders)})"
        for used in header[len(USES_DIRECTIVE) :].split()
    ]
    return f"WITH {', '.join(parts)}\nSELECT * FROM (\n{statement})\n"
