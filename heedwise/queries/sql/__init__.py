"""Reference implementations of the queries in DuckDB SQL, not optimised for performance.

Each ``<topic>/<name>.sql`` corresponds to the query of that name in ``heedwise.queries.<topic>``, and the
tests compare their results. A ``${name}`` placeholder expands to the contents of another file; ``shared`` holds
fragments that are not standalone queries. Input tables must be registered as views under their own names.
"""

from pathlib import Path
from string import Template


def list_sql_files(*extra_dirs: Path) -> dict[str, Path]:
    """Return the SQL files in this package and in ``extra_dirs``, keyed by file stem."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    return {
        path.stem: path
        for directory in search_dirs
        for path in sorted(directory.rglob("*.sql"))
    }


def load_duckdb_sql(name: str, *extra_dirs: Path) -> str:
    """Load the named SQL file and recursively expand its placeholders."""
    files = list_sql_files(*extra_dirs)

    def expand(template_name: str) -> str:
        template = Template(files[template_name].read_text(encoding="utf-8").strip())
        return template.safe_substitute(
            {
                identifier: expand(identifier)
                for identifier in template.get_identifiers()
            }
        )

    return expand(name)
