"""Reference SQL definitions of each job's expected output, for DuckDB.

The definitions live in ``sql/`` next to the jobs. They are written for clarity rather than scale,
and the tests compare the Spark jobs against them. A definition can depend on others, which it
declares in comments such as ``-- uses: readmission_base, merge_encounter_updates as encounters``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_sql_definition(name: str) -> bool:
    return name in _SQL_FILES


def build_sql_definition(name: str) -> str:
    """Build the named job's query over the base tables, inlining its dependencies as CTEs."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    deps = [
        dep.split(" as ")
        for line in _USES_PATTERN.findall(sql)
        for dep in line.split(", ")
    ]
    if not deps:
        return sql
    ctes = ",\n".join(
        f"{dep[-1]} as (\n{build_sql_definition(dep[0])})" for dep in deps
    )
    return f"with {ctes}\nselect * from (\n{sql})\n"
