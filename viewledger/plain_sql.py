"""Reference DuckDB SQL for the queries, used by the tests to verify the Spark results.

Each statement lives in the `sql` directory of its query's package and is written for clarity rather than
scale. Within a statement, `{name}` expands to another statement as a subquery, and `{name over other}`
expands to that subquery with `other` in place of the raw table.
"""

import re
from pathlib import Path

STATEMENTS = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_SUBQUERY = re.compile(r"\{([a-z_]+)(?: over ([a-z_]+))?\}")


def render_sql(name: str) -> str:
    """Render the named statement as self-contained SQL over the exported tables."""

    def expand_placeholder(match: re.Match) -> str:
        subquery_name, source_name = match.groups()
        sql = render_sql(subquery_name)
        return f"(\n{sql.replace('FROM raw_videos', f'FROM ({render_sql(source_name)})') if source_name else sql})"

    return _SUBQUERY.sub(
        expand_placeholder, STATEMENTS[name].read_text(encoding="utf-8")
    )
