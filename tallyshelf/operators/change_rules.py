"""Rules that map change log methods to actions."""

from collections.abc import Mapping
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyshelf.functions.numbers import is_finite


class Action(StrEnum):
    SET = "set"
    """Set the target to ``param_num``."""
    SCALE = "scale"
    """Change the target by ``param_num`` percent."""
    ADD = "add"
    SUBTRACT = "subtract"
    FLAG = "flag"
    """Set the target to the result of the rule's ``test`` condition."""
    DELETE = "delete"
    """Delete the rows permanently."""


ASSIGNMENT_ACTIONS = (Action.SET, Action.FLAG)
ARITHMETIC_ACTIONS = (Action.SCALE, Action.ADD, Action.SUBTRACT)
NUMERIC_ACTIONS = (Action.SET, *ARITHMETIC_ACTIONS)
TARGET_TYPES = {
    Action.SET: ("double", "bigint"),
    Action.SCALE: ("double",),
    Action.ADD: ("double", "bigint"),
    Action.SUBTRACT: ("double", "bigint"),
    Action.FLAG: ("boolean",),
}


@dataclass(frozen=True)
class Rule:
    """Defines how one change log method is applied.

    Numeric actions are skipped unless ``param_num`` is finite. For an integer target it is first
    truncated toward zero. Arithmetic propagates nulls.
    """

    action: Action
    target: str | None = None
    floor: float | None = None
    """Lower bound on the result of a numeric action."""
    test: str = "param_text = 'True'"
    """For flags, an SQL condition on ``param_num`` and ``param_text``. Null counts as false."""

    def __post_init__(self):
        if (Action(self.action) == Action.DELETE) != (self.target is None):
            raise ValueError(
                "Every action but delete needs a target, and delete takes none"
            )
        if self.target and not (self.target.isascii() and self.target.isidentifier()):
            raise ValueError(f"The target {self.target!r} is not a plain column name")
        if self.floor is not None and self.action not in NUMERIC_ACTIONS:
            raise ValueError(f"A {self.action} rule takes no floor")


Rules = Mapping[str, Rule]


def filter_rules_by_action(rules: Rules, *actions: Action) -> Rules:
    return {method: rule for method, rule in rules.items() if rule.action in actions}


def method_has_action(rules: Rules, *actions: Action) -> Column:
    """Check whether a command's method maps to one of ``actions``; null if the method is null."""
    return F.col("method").isin(*filter_rules_by_action(rules, *actions))


def is_known_method(rules: Rules) -> Column:
    return method_has_action(rules, *Action)


def is_delete(rules: Rules) -> Column:
    return method_has_action(rules, Action.DELETE)


def has_usable_param(rules: Rules) -> Column:
    return ~method_has_action(rules, *NUMERIC_ACTIONS) | is_finite("param_num")


def is_valid_command(rules: Rules) -> Column:
    """Return true for commands that replay applies, and false or null for those it skips."""
    return is_known_method(rules) & has_usable_param(rules)
