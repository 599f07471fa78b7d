"""Errors raised by the reconciliation operators."""


class ReconciliationError(Exception):
    """Base class of every error raised by tallymatch."""


class MissingColumnsError(ReconciliationError):
    """An input lacks columns its rules require; the message names them."""

    def __init__(self, missing, available=None, table=None):
        self.missing = list(missing)
        self.table = table
        where = f" in {table}" if table else ""
        msg = f"missing required column(s){where}: " + ", ".join(repr(c) for c in self.missing)
        if available is not None:
            msg += "; available: " + ", ".join(repr(c) for c in available)
        super().__init__(msg)


class RuleError(ReconciliationError):
    """A rule set is malformed: unknown rule, merge type, policy or column."""


class SourceError(ReconciliationError):
    """Input files cannot be selected or parsed (no file for a side, missing sheet)."""


from tallymatch.shipping import ship_with_tasks

ship_with_tasks(__name__)
