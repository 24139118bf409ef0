"""Reference implementations of the plans, written as DuckDB SQL over the landing tables.

``<plan>.sql`` is a plan's query, and ``shared/<name>.sql`` is a CTE that any query can reference by name.
The queries favour readability over performance; the tests compare every plan with its reference query.
"""

import re
from importlib.resources import files

_FOLDER = files(__name__)


def names() -> list[str]:
    """Return the sorted names of the plans that have a reference query."""
    return sorted(_texts(_FOLDER))


def statement(name: str) -> str:
    """Return a plan's reference query as executable SQL."""
    return with_shared_relations((_FOLDER / f"{name}.sql").read_text(encoding="utf-8"))


def with_shared_relations(query: str) -> str:
    """Prepend a CTE for each shared relation that the query depends on."""
    shared_sql = _texts(_FOLDER / "shared")
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for relation in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if relation in shared_sql and relation not in ctes:
                collect_dependencies(shared_sql[relation])
                ctes[relation] = shared_sql[relation]

    collect_dependencies(query)
    if not ctes:
        return query
    definitions = ",\n".join(
        f"{relation} AS MATERIALIZED (\n{sql})" for relation, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{query})"


def _texts(folder) -> dict[str, str]:
    sql_files = (file for file in folder.iterdir() if file.name.endswith(".sql"))
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }
