"""Independent reference implementations of the queries, written in DuckDB SQL over the source tables.

``sql/<name>.sql`` contains one SELECT. Its first line may declare dependencies on other files, read as tables:
``-- uses: a, b``. An ``a=c`` entry overrides ``a`` with the file ``c`` for all subsequent references.
The statements favour clarity over performance; the tests compare query results against them.
"""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_DIRECTIVE = "-- uses:"


def build_statement(name: str) -> str:
    """Build the full SQL statement for a query, including its dependencies as common table expressions."""
    ctes: dict[str, str] = {}
    _add_cte(name, name, ctes)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def has_statement(name: str) -> bool:
    """Return whether a reference SQL file exists for the named query."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def _add_cte(cte_name: str, file_stem: str, ctes: dict[str, str]) -> None:
    if cte_name in ctes:
        return
    sql = (_SQL_DIR / f"{file_stem}.sql").read_text(encoding="utf-8")
    if sql.startswith(_USES_DIRECTIVE):
        for dependency in (
            sql.partition("\n")[0].removeprefix(_USES_DIRECTIVE).split(",")
        ):
            name, _, override = dependency.strip().partition("=")
            _add_cte(name, override or name, ctes)
    ctes[cte_name] = sql
