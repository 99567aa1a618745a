"""Reference implementation of change log replay, one command and one row at a time."""

import math

from tallyshelf.operators.change_rules import Action, Rules


def reference_replay(rows: list[dict], log: list[tuple], rules: Rules) -> list[dict]:
    """Apply the log to each row in sequence order and return the rows that are not deleted.

    Assumes ``quantity`` is the only integer target and that flags compare against the text "True".
    """
    replayed_rows = []
    for row in rows:
        row = {"update_counter": 0} | row
        matching_commands = [
            (rules[method], param_num, param_text)
            for _, name, method, param_num, param_text in sorted(log)
            if name is not None and name == row["name"] and method in rules
        ]
        if any(rule.action == Action.DELETE for rule, _, _ in matching_commands):
            continue
        for rule, param_num, param_text in matching_commands:
            if rule.action == Action.FLAG:
                row[rule.target] = param_text == "True"
            elif param_num is not None and math.isfinite(param_num):
                param_num = int(param_num) if rule.target == "quantity" else param_num
                value = _apply_action(rule.action, row[rule.target], param_num)
                if None not in (value, rule.floor):
                    value = max(value, type(value)(rule.floor))
                row[rule.target] = value
            else:
                continue
            row["update_counter"] += 1
        replayed_rows.append(row)
    return replayed_rows


def _apply_action(action: Action, value, operand):
    if action == Action.SET:
        return operand
    if value is None:
        return None
    if action == Action.SCALE:
        # A 100% reduction gives zero, even if the value has overflowed to infinity.
        return 0.0 if operand == -100 else value * (1 + operand / 100)
    return value + operand if action == Action.ADD else value - operand
