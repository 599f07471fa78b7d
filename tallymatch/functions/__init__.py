"""Column expressions shared by the rule sets: money parsing, NA blanking, key derivation.

Each helper returns a ``pyspark.sql.Column`` built only from Spark built-ins, so
it stays inside whole-stage code generation and behaves the same with ANSI mode
on or off (``try_cast`` and ``get`` instead of ``CAST`` and ``[]``).
"""

from tallymatch.functions.keys import (
    bank_reference,
    book_reference,
    concat_names,
    contains_marker,
    extract_reference,
    token_after,
)
from tallymatch.functions.money import (
    MONEY_TYPE,
    add_plain_amounts,
    amounts_equal,
    parse_amount,
    parse_plain_amount,
)
from tallymatch.functions.text import blank_na

__all__ = [
    "MONEY_TYPE",
    "add_plain_amounts",
    "amounts_equal",
    "bank_reference",
    "blank_na",
    "book_reference",
    "concat_names",
    "contains_marker",
    "extract_reference",
    "parse_amount",
    "parse_plain_amount",
    "token_after",
]
