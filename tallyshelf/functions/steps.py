"""Arithmetic update steps, encoded as structs so they can be stored and applied in order.

A step maps ``x`` to ``max(x * factor + shift, low)``. A null ``low`` means no lower bound.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyshelf.functions.numbers import safe_multiply


def step(seq: Column, factor: Column, shift: Column, lower_bound: Column) -> Column:
    """Build a step struct. ``seq`` is the first field so that steps sort in log order."""
    fields = {"seq": seq, "factor": factor, "shift": shift, "low": lower_bound}
    return F.struct(*(column.alias(name) for name, column in fields.items()))


def apply_steps(value: Column | str, steps: Column | str) -> Column:
    """Apply an array of ``steps`` to ``value`` in order, preserving nulls."""
    return F.aggregate(steps, value, _apply_step)


def combine_shifts(steps: Column) -> Column:
    """Reduce integer ``steps`` to an equivalent array of at most one step.

    All factors must be 1. Floating-point steps cannot be combined because each one rounds.
    """

    def compose(acc: Column, next_step: Column) -> Column:
        lower_bound = F.greatest(acc["low"] + next_step["shift"], next_step["low"])
        return step(
            next_step["seq"],
            next_step["factor"],
            acc["shift"] + next_step["shift"],
            lower_bound,
        )

    num_steps = F.size(steps)
    combined = F.aggregate(F.slice(steps, 2, num_steps), steps[0], compose)
    return F.when(num_steps > 1, F.array(combined)).otherwise(steps)


def _apply_step(value: Column, change: Column) -> Column:
    updated = safe_multiply(value, change["factor"]) + change["shift"]
    return F.when(value.isNotNull(), F.greatest(updated, change["low"]))
