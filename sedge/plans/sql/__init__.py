"""DuckDB SQL reference implementations of jobs, run over views of the raw tables to cross-check results in tests."""

from importlib.resources import files

# Shared views that other statements reference as CTEs, in dependency order.
VIEWS = ("listed_links", "rated_months", "good_pixels", "cell_rain")


def load_statement(name: str) -> str:
    """Load the statement in ``<name>.sql``, including the views it depends on."""
    return prepend_views(_read_sql_file(name))


def prepend_views(sql: str) -> str:
    """Prepend the shared views that ``sql`` depends on as CTEs."""
    ctes = []
    for view in reversed(VIEWS):
        if view in " ".join([sql, *ctes]):
            ctes.insert(0, f"{view} AS (\n{_read_sql_file(view)})")
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})" if ctes else sql


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
