"""Load reference SQL used to cross-check the Spark queries in DuckDB.

The statements live in each package's ``sql`` directory and read the input tables by name. They
share no code or rule tables with the Spark implementation, so a bug in either causes a mismatch.
"""

from pathlib import Path
from string import Template


def list_sql_files() -> dict[str, Path]:
    """Return the path of every SQL file, keyed by query name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def load_sql(name: str) -> str:
    """Load the named SQL statement, recursively expanding ``${ref}`` references to other ones."""
    template = Template(list_sql_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {ref: load_sql(ref) for ref in template.get_identifiers()}
    )
