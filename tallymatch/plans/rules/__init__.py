"""Bundled rule sets, loaded from the YAML files beside this module."""

from __future__ import annotations

import copy
from functools import lru_cache
from importlib import resources

import yaml

from tallymatch.plans.engine import rule_sections

NAMES = ("book_vs_bank", "payouts", "loans", "payouts_by_account")


@lru_cache(maxsize=None)
def _load(name: str) -> dict:
    text = resources.files(__package__).joinpath(f"{name}.yml").read_text(encoding="utf-8")
    return rule_sections(yaml.safe_load(text))


def load_rules(name: str) -> dict:
    """A fresh copy of a bundled rule set's sections (safe to modify)."""
    if name not in NAMES:
        raise KeyError(f"no bundled rule set {name!r}; have {NAMES}")
    return copy.deepcopy(_load(name))
