"""Independent reference implementations of the queries in plain DuckDB SQL.

``sql/`` has a folder for each query module and one for shared SQL. Each file contains one SELECT, named for what it
computes. It can read the extract tables and reference other files by name as if they were tables. A ``${name}``
placeholder inlines another file's complete statement instead, so that statement reads any CTEs that shadow the
extract tables in the enclosing SELECT.
"""

import re
from functools import cache
from importlib import resources

# Columns with nondeterministic values, by query. The reference SQL covers all other columns.
NONDETERMINISTIC_COLUMNS = {
    "load_audit": ["seconds"],
    "fact_sales_lineage": ["batch_id"],
    "incremental_refresh_to_gold": ["product_key", "customer_key"],
}


@cache
def _read_sql_templates() -> dict[str, str]:
    sql_files = (
        file
        for folder in (resources.files(__package__) / "sql").iterdir()
        for file in folder.iterdir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }


def has_sql(name: str) -> bool:
    """Return whether a SQL template with this name exists."""
    return name in _read_sql_templates()


def statement(name: str) -> str:
    """Build the complete SQL statement for the named query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_render_template(cte_name)})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _render_template(name: str) -> str:
    return re.sub(
        r"\$\{(\w+)}", lambda match: statement(match[1]), _read_sql_templates()[name]
    )


def _resolve_dependencies(name: str) -> list[str]:
    """Return the template's transitive dependencies in topological order, followed by its own name."""
    direct_deps = [
        table
        for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _read_sql_templates()[name])
        if has_sql(table)
    ]
    return list(
        dict.fromkeys(
            [
                *(dep for table in direct_deps for dep in _resolve_dependencies(table)),
                name,
            ]
        )
    )
