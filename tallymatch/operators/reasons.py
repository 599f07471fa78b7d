"""Reason texts attached to exception rows (part of the output format)."""

# A row with no partner on the other side.
UNMATCHED = "Match not Found"
# A row whose business key holds conflicting values, set aside before matching.
CONFLICT = "Unique UID couldn't be established"
