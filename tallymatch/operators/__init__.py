"""DataFrame operators of a reconciliation: prepare, consolidate, match."""

from tallymatch.operators.consolidate import (
    check_unique,
    conflicting_uids,
    dedup_rows,
    distinct_per_uid,
    flag_valid,
    keep_consistent,
    merge_rows,
    merge_sum,
    merge_unique,
    quarantine_conflicts,
)
from tallymatch.operators.match import (
    match_policy,
    match_semi,
    match_theta,
    tag_reason,
    union_exceptions,
    unmatched_left,
    unmatched_right,
)
from tallymatch.operators.prepare import (
    blank_na_columns,
    derive_columns,
    keep_columns,
    require_columns,
)

__all__ = [
    "blank_na_columns",
    "check_unique",
    "conflicting_uids",
    "dedup_rows",
    "derive_columns",
    "distinct_per_uid",
    "flag_valid",
    "keep_columns",
    "keep_consistent",
    "match_policy",
    "match_semi",
    "match_theta",
    "merge_rows",
    "merge_sum",
    "merge_unique",
    "quarantine_conflicts",
    "require_columns",
    "tag_reason",
    "union_exceptions",
    "unmatched_left",
    "unmatched_right",
]
