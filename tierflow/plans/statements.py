"""Load the DuckDB reference queries in the `sql/` folders, which define each job's output independently of Spark.

They read the archive's tables as views with the same names. The placeholder `{{package/name}}` references a job's
statement, and `{{name}}` references one in the same folder.
"""

import re
from importlib.resources import files


def load_statement(name: str, root: str = "tierflow.plans") -> str:
    """Load the statement `package/name` from the `root` package, recursively inlining referenced statements."""
    package, stem = name.split("/")
    sql = (files(root) / package / "sql" / f"{stem}.sql").read_text(encoding="utf-8")
    sql = re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_statement(f'{package}/{match[1]}', root)})",
        sql,
    )
    return re.sub(
        r"\{\{(\w+/\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )
