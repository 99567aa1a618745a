"""Apply an ordered change log of updates and deletes using aggregations and joins.

A log row has a key, a unique ``seq``, a ``method``, ``param_num`` and ``param_text``. A command
applies to every table row with its key. Each valid command is converted to an *effect*: a row with
the key, ``seq``, the ``UPDATES`` count, the ``DELETED_AT`` sequence number, and, for a target such
as ``price``, whichever of these columns its rules require:

``price_set``, ``price_set_at``
    The assigned value and its ``seq``.
``price_shift``
    An increment, used when increments are order-independent.
``price_step``
    An arithmetic step, used when order matters.

The first scan of the log aggregates everything except the steps by key. The second collects only
the *live* steps: those of non-deleted keys after their last assignment. Steps are applied
sequentially, however many there are, so results are bit-identical to a command-by-command replay.

Integer arithmetic uses decimals, so overflow is an error only when the final value of a
non-deleted row does not fit in 64 bits.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyshelf.functions.numbers import WIDE_INTEGER, to_wide_integer
from tallyshelf.functions.steps import apply_steps, combine_shifts, step
from tallyshelf.operators import ordered
from tallyshelf.operators.change_rules import (
    ARITHMETIC_ACTIONS,
    ASSIGNMENT_ACTIONS,
    TARGET_TYPES,
    Action,
    Rule,
    Rules,
    is_delete,
    is_valid_command,
    filter_rules_by_action,
)
from tallyshelf.operators.conform import default_missing_columns
from tallyshelf.operators.long_runs import compute_final_values
from tallyshelf.operators.relational import union_all
from tallyshelf.operators.skew import lookup_join
from tallyshelf.storage.scratch import materialize

UPDATES = "updates"
DELETED_AT = "deleted_at"
# Maximum number of steps joined to each row of a key. Longer runs are handled by ``long_runs``,
# which produces the same values.
SHORT_RUN = 1024

_STEP_COUNT = "_step_count"
_IS_LONG = "_is_long"


def apply_change_log(
    table: DataFrame,
    log: DataFrame,
    rules: Rules,
    columns: Sequence[str] | None = None,
    **column_names: str,
) -> DataFrame:
    """Apply ``log`` to ``table`` and return non-deleted rows with final values and update counts.

    If ``columns`` is given, only those are returned and no other target is computed.
    ``column_names`` overrides the ``key``, ``seq``, ``row_id`` and ``counter`` column names of
    ``ChangeLogReplay``.
    """
    replay = ChangeLogReplay(rules, table.schema, columns, **column_names)
    replayed_df = replay.apply(table, replay.effects(log))
    active_df = replayed_df.filter(F.col(DELETED_AT).isNull()).drop(DELETED_AT)
    return active_df.select(*columns) if columns else active_df


class ChangeLogReplay:
    """The stages of a change log replay for the given ``rules`` and table schema."""

    def __init__(
        self,
        rules: Rules,
        schema: StructType,
        columns: Sequence[str] | None = None,
        key: str = "name",
        seq: str = "seq",
        row_id: str = "id",
        counter: str = "update_counter",
    ):
        self.rules = rules
        self.key = key
        self.seq = seq
        self.row_id = row_id
        self.counter = counter
        target_names = dict.fromkeys(
            rule.target for rule in rules.values() if rule.target
        )
        if missing := [name for name in target_names if name not in schema.names]:
            raise ValueError(f"The table lacks the target columns {missing}")
        self._targets = [
            _Target(name, schema[name].dataType.simpleString(), rules)
            for name in target_names
            if columns is None or name in columns
        ]
        self._ordered = [target for target in self._targets if target.is_ordered]

    def effects(self, log: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return one effect per valid command with a non-null key, plus the ``keep`` columns."""
        seq = F.col(self.seq).cast("long")
        is_deletion = is_delete(self.rules)
        exprs = {
            self.seq: seq,
            UPDATES: (~is_deletion).cast("long"),
            DELETED_AT: F.when(is_deletion, seq),
        }
        for target in self._targets:
            exprs |= target.effect(seq)
        valid_df = log.filter(
            F.col(self.key).isNotNull() & is_valid_command(self.rules)
        )
        return valid_df.select(self.key, *keep, *_alias_columns(exprs))

    def totals(self, effects: DataFrame) -> DataFrame:
        """Aggregate everything except the steps into one effect per key.

        The result is materialized if any target has order-dependent steps.
        """
        aggs = {
            self.seq: F.max(self.seq),
            UPDATES: F.sum(UPDATES),
            DELETED_AT: F.min(DELETED_AT),
        }
        for target in self._targets:
            aggs |= target.totals()
        if not self._ordered:
            return effects.groupBy(self.key).agg(*_alias_columns(aggs))
        max_live_steps = sum(target.most_live_steps() for target in self._ordered)
        aggs[_STEP_COUNT] = sum(F.count(target.step_at) for target in self._ordered)
        aggs[_IS_LONG] = aggs[DELETED_AT].isNull() & (max_live_steps > SHORT_RUN)
        return materialize(
            effects.groupBy(self.key).agg(*_alias_columns(aggs)), "log-totals"
        )

    def apply(
        self, table: DataFrame, effects: DataFrame, totals: DataFrame | None = None
    ) -> DataFrame:
        """Apply the effects to every row of ``table``, reusing precomputed ``totals`` if given.

        Deleted rows are returned with ``DELETED_AT`` set and every target null.
        """
        zero = F.lit(0).cast("long")
        df = table = default_missing_columns(table, {self.counter: zero})
        net_effects = totals = self.totals(effects) if totals is None else totals
        final_cols = {target.name: target.final_value() for target in self._targets}
        if self._ordered:
            blocks = self._blocks(self._live_steps(effects, totals))
            if not totals.filter(_IS_LONG).isEmpty():
                blocks = materialize(blocks, "log-steps")
                for target in self._ordered:
                    df = self._with_long_run_end(df, totals, blocks, target)
                    final_cols[target.name] = F.coalesce(
                        target.end, final_cols[target.name]
                    )
            short_runs = blocks.filter(~F.col(_IS_LONG)).drop(_IS_LONG, "_block")
            net_effects = totals.join(short_runs, self.key, "left")
            for target in self._ordered:
                net_effects = net_effects.withColumns(target.settled())

        is_active = F.isnull(DELETED_AT)
        for target in self._targets:
            final_cols[target.name] = F.when(
                is_active, final_cols[target.name].cast(target.sql_type)
            )
        final_cols[self.counter] = F.col(self.counter) + F.coalesce(UPDATES, zero)
        joined_df = lookup_join(
            df, net_effects.drop(self.seq), [self.key], [self.row_id], "left"
        )
        return joined_df.withColumns(final_cols).select(*table.columns, DELETED_AT)

    def prune(self, effects: DataFrame) -> DataFrame:
        """Compact the effects without changing the result, even if late commands are added.

        Each key keeps one row of totals. Unless the key is deleted, its steps after the last
        assignment remain separate rows, because a late-arriving assignment may fall between them.
        """
        totals = self.totals(effects)
        dfs = [totals, self._live_steps(effects, totals)] if self._ordered else [totals]
        return union_all(dfs).select(effects.columns)

    def _live_steps(self, effects: DataFrame, totals: DataFrame) -> DataFrame:
        """Return the steps of non-deleted keys after their last assignment."""
        step_cols = [target.step for target in self._ordered]
        steps = effects.select(self.key, self.seq, *step_cols).dropna(
            "all", subset=step_cols
        )
        set_at_cols = [target.set_at for target in self._ordered if target.assignments]
        cutoffs = totals.filter(F.col(_STEP_COUNT) > 0).select(
            self.key, DELETED_AT, _IS_LONG, _STEP_COUNT, *set_at_cols
        )
        joined_df = lookup_join(
            steps, cutoffs, [self.key], [self.seq], row_count=_STEP_COUNT
        )
        live_exprs = [
            F.when(target.is_live(), F.col(target.step)) for target in self._ordered
        ]
        live_df = joined_df.select(
            self.key,
            self.seq,
            _IS_LONG,
            *_alias_columns(dict(zip(step_cols, live_exprs))),
        )
        return live_df.dropna("all", subset=step_cols)

    def _blocks(self, steps: DataFrame) -> DataFrame:
        """Collect steps into sorted arrays: one per short run, otherwise one per ``seq`` range."""
        block = F.when(
            F.col(_IS_LONG), F.shiftright(self.seq, ordered.BLOCK_BITS)
        ).alias("_block")
        aggs = {target.steps: target.gathered() for target in self._ordered}
        return steps.groupBy(self.key, _IS_LONG, block).agg(*_alias_columns(aggs))

    def _with_long_run_end(
        self, df: DataFrame, totals: DataFrame, blocks: DataFrame, target: "_Target"
    ) -> DataFrame:
        """Add the target's ``end`` value to the rows of keys with long runs."""
        join_keys, id_cols = [self.key], [self.row_id]
        with_start_df = lookup_join(
            df, totals.filter(_IS_LONG).drop(self.seq), join_keys, id_cols, "left"
        )
        start = F.when(F.col(_IS_LONG), target.start_value())
        with_start_df = with_start_df.select(*df.columns, start.alias("_start"))
        long_runs = blocks.filter(_IS_LONG).select(self.key, "_block", target.steps)
        start_values = with_start_df.select(self.key, "_start").toDF("key", "start")
        end_values = compute_final_values(
            start_values, long_runs.toDF("key", "block", "steps")
        )
        end_values = end_values.toDF(self.key, "_start", target.end)
        return lookup_join(
            with_start_df, end_values, [self.key, "_start"], id_cols, "left"
        ).drop("_start")


class _Target:
    """Builds the effect expressions for one column that the rules modify."""

    def __init__(self, name: str, sql_type: str, rules: Rules):
        target_rules = {
            method: rule for method, rule in rules.items() if rule.target == name
        }
        for method, rule in target_rules.items():
            if sql_type not in TARGET_TYPES[rule.action]:
                raise ValueError(
                    f"{method} cannot {rule.action} a column of type {sql_type}"
                )
        self.name, self.sql_type = name, sql_type
        self.is_whole = sql_type == "bigint"
        self.work_type = WIDE_INTEGER if self.is_whole else sql_type
        self.set_to = f"{name}_set"
        self.set_at = f"{name}_set_at"
        self.shift = f"{name}_shift"
        self.step = f"{name}_step"
        self.steps = f"{name}_steps"
        self.end = f"{name}_end"
        self.step_at = f"{self.step}.seq"
        self.assignments = filter_rules_by_action(target_rules, *ASSIGNMENT_ACTIONS)
        self.arithmetic = filter_rules_by_action(target_rules, *ARITHMETIC_ACTIONS)
        # Integer increments commute, unless a floor or an assignment comes between them.
        self.is_summed = (
            self.is_whole
            and not self.assignments
            and all(rule.floor is None for rule in target_rules.values())
        )
        self.is_ordered = bool(self.arithmetic) and not self.is_summed

    def effect(self, seq: Column) -> dict[str, Column]:
        columns = {}
        if self.assignments:
            columns[self.set_to] = _by_method(self.assignments, self._assigned)
            columns[self.set_at] = _by_method(self.assignments, lambda _: seq)
        if self.is_summed:
            columns[self.shift] = _by_method(self.arithmetic, self._operand)
        if self.is_ordered:
            columns[self.step] = _by_method(
                self.arithmetic, lambda rule: self._step(rule, seq)
            )
        return columns

    def totals(self) -> dict[str, Column]:
        if self.assignments:
            return {
                self.set_to: F.max_by(self.set_to, self.set_at),
                self.set_at: F.max(self.set_at),
            }
        return {self.shift: F.sum(self.shift)} if self.is_summed else {}

    def most_live_steps(self) -> Column:
        """Return an aggregate giving an upper bound on a key's live step count.

        The count cannot exceed the number of sequence numbers after the last assignment.
        """
        if not self.assignments:
            return F.count(self.step_at)
        seq_span = F.try_subtract(F.max(self.step_at), F.max(self.set_at))
        return F.greatest(F.least(F.count(self.step_at), seq_span), F.lit(0))

    def is_live(self) -> Column:
        """Check whether a step still affects the result, given the totals of its key."""
        if not self.assignments:
            return F.isnull(DELETED_AT)
        is_after_assignment = F.isnull(self.set_at) | (
            F.col(self.step_at) > F.col(self.set_at)
        )
        return F.isnull(DELETED_AT) & is_after_assignment

    def gathered(self) -> Column:
        steps = F.sort_array(F.collect_list(self.step))
        return combine_shifts(steps) if self.is_whole else steps

    def settled(self) -> dict[str, Column]:
        """Apply the steps once per key when an assignment overrides the row's original value."""
        if not self.assignments:
            return {}
        return {
            self.set_to: F.coalesce(apply_steps(self.set_to, self.steps), self.set_to),
            self.steps: F.when(F.isnull(self.set_to), F.col(self.steps)),
        }

    def start_value(self) -> Column:
        original_value = F.col(self.name).cast(self.work_type)
        return (
            F.coalesce(self.set_to, original_value)
            if self.assignments
            else original_value
        )

    def final_value(self) -> Column:
        value = self.start_value()
        if self.is_summed:
            return value + F.coalesce(self.shift, F.lit(0))
        return (
            F.coalesce(apply_steps(value, self.steps), value)
            if self.is_ordered
            else value
        )

    def _assigned(self, rule: Rule) -> Column:
        if rule.action == Action.FLAG:
            return F.expr(rule.test).eqNullSafe(True)
        return F.greatest(self._operand(rule), self._number(rule.floor))

    def _operand(self, rule: Rule) -> Column:
        param = F.col("param_num")
        return self._number(-param if rule.action == Action.SUBTRACT else param)

    def _number(self, value: Column | float | None) -> Column:
        number = F.lit(value).cast("double")
        return to_wide_integer(number) if self.is_whole else number

    def _step(self, rule: Rule, seq: Column) -> Column:
        if rule.action == Action.SCALE:
            factor = 1 + F.col("param_num") / 100
            shift = self._number(0)
        else:
            factor = self._number(1)
            shift = self._operand(rule)
        return step(seq, factor, shift, self._number(rule.floor))


def _by_method(rules: Rules, build_expr: Callable[[Rule], Column]) -> Column:
    """Select the value for the rule matching a command's method, or null if none matches."""
    method = F.col("method")
    return F.coalesce(
        *(F.when(method == name, build_expr(rule)) for name, rule in rules.items())
    )


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
