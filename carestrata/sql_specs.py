"""Reference implementations of each query in DuckDB SQL, used by the tests to compute expected results.

The specs are the ``.sql`` files next to the code. They reference landing tables by name and may reference
each other by file name. No job uses them.
"""

import re
from pathlib import Path

SPEC_FILES = {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def build_spec_sql(name: str) -> str:
    """Build the SQL for the named spec, with its dependencies prepended as common table expressions."""
    statements: dict[str, str] = {}

    def add_with_dependencies(spec_name: str) -> None:
        if spec_name not in statements:
            sql = SPEC_FILES[spec_name].read_text(encoding="utf-8")
            for relation in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
                if relation in SPEC_FILES:
                    add_with_dependencies(relation)
            statements[spec_name] = sql

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{relation} AS (\n{sql})" for relation, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
