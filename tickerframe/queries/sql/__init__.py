"""Independent DuckDB SQL reference implementations of the queries, run against the landing tables.

The statements favour readability over performance, and the tests compare the Spark results with them.
Each file declares its dependencies on other statements in a line that starts with ``-- uses:``.
"""

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for ``name``, including its transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        sql = files(__package__).joinpath(f"{cte_name}.sql").read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                    add_cte(dependency.strip())
        ctes[cte_name] = f"{cte_name} AS MATERIALIZED (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
