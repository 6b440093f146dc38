"""DataFrame operators: aggregation, ranking, projection and SQL."""

from tripflow.operators.aggregate import (
    daily_totals,
    group_argmax,
    group_max,
    latest_by_key,
    rows_at_group_max,
)
from tripflow.operators.transform import (
    drop_header_lines,
    flatten_struct,
    project,
    run_sql,
    set_file_count,
    type_fields,
)

__all__ = [
    "daily_totals",
    "drop_header_lines",
    "flatten_struct",
    "group_argmax",
    "group_max",
    "latest_by_key",
    "project",
    "rows_at_group_max",
    "run_sql",
    "set_file_count",
    "type_fields",
]
