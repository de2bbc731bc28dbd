"""Load rules from TOML files, so that analysts can add rules without changing code.

Each TOML table defines a rule of the same name, with these keys:

- one feature: ``value``, a ``ratio`` of two expressions, or a ``sum``, ``count`` or ``max`` over a ``window``;
- one threshold: ``at_least`` or ``above``;
- optionally ``only``, ``profile``, ``feature_name`` and ``table``, which map to the same fields of ``Rule``.
"""

from __future__ import annotations

import tomllib
from collections.abc import Collection
from datetime import timedelta
from importlib import resources
from pathlib import Path
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyward.operators.trailing import (
    TrailingAggregate,
    rolling_count,
    rolling_max,
    rolling_sum,
)
from tallyward.plans.monitoring.rules import Ratio, Rule, standard_rules, structuring

_WINDOW_FEATURES = {"sum": rolling_sum, "count": rolling_count, "max": rolling_max}


def read_rules(path: str | Path) -> list[Rule]:
    """Read rules from a TOML file."""
    return parse_rules(Path(path).read_text(encoding="utf-8"))


def resolve_rule(rule: Rule | str) -> Rule:
    """Resolve a rule from a ``Rule`` instance, a standard rule name, or the path to a file with exactly one rule."""
    if isinstance(rule, Rule):
        return rule
    matches = [
        builtin
        for builtin in (*standard_rules(), structuring())
        if builtin.name == rule
    ] or read_rules(rule)
    if len(matches) > 1:
        raise ValueError(f"{rule} declares {len(matches)} rules where one is needed")
    return matches[0]


def read_example_rules() -> list[Rule]:
    """Read the rules from the bundled ``example_rules.toml``."""
    return parse_rules(
        resources.files(__package__)
        .joinpath("example_rules.toml")
        .read_text(encoding="utf-8")
    )


def parse_rules(text: str) -> list[Rule]:
    """Parse rules from TOML text. Unknown keys raise an error, since a typo could silently weaken a rule."""
    rules = [_rule(name, dict(config)) for name, config in tomllib.loads(text).items()]
    if not rules:
        raise ValueError("no rule is declared")
    return rules


def _rule(name: str, config: dict[str, Any]) -> Rule:
    threshold_key = _require_one_of(name, config, ("at_least", "above"))
    rule = Rule(
        name=name,
        table=config.pop("table", f"{name}_alerts"),
        feature=_parse_feature(name, config),
        feature_name=config.pop("feature_name", f"{name}_value"),
        threshold=config.pop(threshold_key),
        strictly_above=threshold_key == "above",
        **{
            filter_key: F.expr(config.pop(filter_key))
            for filter_key in ("only", "profile")
            if filter_key in config
        },
    )
    if config:
        raise ValueError(f"rule {name} has no use for {', '.join(config)}")
    return rule


def _parse_feature(
    rule_name: str, config: dict[str, Any]
) -> Column | Ratio | TrailingAggregate:
    feature_key = _require_one_of(
        rule_name, config, ("value", "ratio", *_WINDOW_FEATURES)
    )
    if feature_key == "value":
        return F.expr(config.pop(feature_key))
    if feature_key == "ratio":
        return Ratio(*map(F.expr, config.pop(feature_key)))
    window_duration = timedelta(
        **config.pop(_require_one_of(rule_name, config, ("window",)))
    )
    return _WINDOW_FEATURES[feature_key](
        F.expr(config.pop(feature_key)), window_duration
    )


def _require_one_of(
    rule_name: str, keys: Collection[str], choices: Collection[str]
) -> str:
    present_keys = [choice for choice in choices if choice in keys]
    if len(present_keys) != 1:
        raise ValueError(f"rule {rule_name} needs exactly one of: {', '.join(choices)}")
    return present_keys[0]
