import math
import random
from functools import partial

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyshelf.operators.change_log import ChangeLogReplay, apply_change_log
from tallyshelf.operators.change_rules import Action, Rule
from tallyshelf.operators.relational import union_all
from tallyshelf.plans import change_audit, product_history, products
from tallyshelf.plans.products import PRODUCTS, STOCK_RULES
from tallyshelf.queries.products import PRODUCTS_AFTER_LOG_SQL
from tallyshelf.sources.tables import TABLE_SCHEMAS, read_tables
from tallyshelf.storage.store import Store
from tests.support.compare import assert_rows, collect_rows, run_sql
from tests.support.encoders import make_dataframe
from tests.support.plain_replay import reference_replay
from tests.support.stops import Stopped, stop_at_commit

STOCK_SCHEMA = (
    "id BIGINT, name STRING, price DOUBLE, quantity BIGINT, is_available BOOLEAN"
)
LOG_SCHEMA = TABLE_SCHEMAS["product_updates"]

OPENING_STOCK = [
    (1, "lamp", 100.0, 5, True),
    (2, "lamp", 40.0, 1, False),
    (3, "desk", 80.0, 2, False),
    (4, "rug", 10.0, 9, True),
    (5, "vase", None, 3, True),
    (6, "mat", 7.0, 4, True),
    (7, "pen", 20.0, 0, False),
    (8, None, -1.0, None, None),
]
COMMANDS = [
    (1, "lamp", "price_percent", 50, None),
    (2, "lamp", "quantity_sub", 3.9, None),
    (3, "lamp", "available", None, "True"),
    (4, "desk", "price_percent", 25, None),
    (5, "desk", "price_abs", 8, None),
    (6, "desk", "price_percent", -50, None),
    (7, "desk", "quantity_sub", -4, None),
    (8, "rug", "remove", None, None),
    (9, "rug", "price_abs", 99, None),
    (10, "vase", "price_percent", 10, None),
    (11, "vase", "available", 1, None),
    (12, "mat", "rename", 1, None),
    (13, "ghost", "quantity_add", 5, None),
    (14, "pen", "price_percent", -150, None),
    (15, "pen", "price_percent", -300, None),
    (16, "pen", "quantity_add", 0, None),
    (17, "mat", "price_abs", math.inf, None),
    (18, None, "remove", None, None),
]
EXPECTED_CLOSING_STOCK = [
    (1, "lamp", 150.0, 2, True, 3),
    (2, "lamp", 60.0, -2, True, 3),
    (3, "desk", 4.0, 6, False, 4),
    (5, "vase", None, 3, False, 2),
    (6, "mat", 7.0, 4, True, 0),
    (7, "pen", 0.0, 0, False, 3),
    (8, None, 0.0, None, None, 0),
]

floors = st.sampled_from([None, 0, -20, 5])
rule_sets = st.lists(
    st.builds(
        Rule,
        st.sampled_from(["set", "scale", "add", "subtract"]),
        st.just("price"),
        floors,
    )
    | st.builds(
        Rule, st.sampled_from(["set", "add", "subtract"]), st.just("quantity"), floors
    )
    | st.just(Rule(Action.FLAG, "is_available")),
    min_size=3,
    max_size=7,
    unique=True,
)
few_examples = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)


@pytest.fixture
def stock(spark):
    return make_dataframe(spark, OPENING_STOCK, STOCK_SCHEMA)


@pytest.fixture
def log(spark):
    return make_dataframe(spark, reversed(COMMANDS), LOG_SCHEMA)


def generate_random_case(spark, rules: list[Rule]):
    """Return a random table and log, the rules by method name, and the expected replay output."""
    rng = random.Random(repr(rules))
    rules_by_method = {f"it's method {index}": rule for index, rule in enumerate(rules)}
    weights = [1 if rule.action == Action.SET else 15 for rule in rules]
    names = ["hot"] * 10 + ["warm"] * 3 + [None, *"abcdefghijklmnop"]
    operands = [-250.0, -150.0, -30.5, -7.9, 0.1, 3.3, 12.0, 40.0] * 9 + [
        None,
        math.nan,
        -100.0,
    ]
    choice, prices = rng.choice, [*operands[:8], None]
    rows = [
        (n, choice(names), choice(prices), rng.randint(-30, 30), None)
        for n in range(60)
    ]
    commands = [
        (
            seq,
            choice(names),
            *rng.choices(list(rules_by_method), weights),
            choice(operands),
            text,
        )
        for seq, text in zip(rng.sample(range(-400, 400), 400), ["True", "no"] * 200)
    ]
    table = make_dataframe(spark, rows, STOCK_SCHEMA)
    expected = reference_replay(
        [dict(zip(table.columns, row)) for row in rows], commands, rules_by_method
    )
    return table, make_dataframe(spark, commands, LOG_SCHEMA), rules_by_method, expected


def test_replay_produces_expected_closing_stock(stock, log):
    assert_rows(products.replay(stock, log), EXPECTED_CLOSING_STOCK)


def test_prices_exactly_match_sequential_replay(spark, shop_tables):
    replayed = products.replay(
        *read_tables(spark, shop_tables, "products", "product_updates")
    )
    assert sorted(collect_rows(replayed)) == sorted(
        run_sql(shop_tables, PRODUCTS_AFTER_LOG_SQL)[1]
    )


@few_examples
@given(rules=rule_sets)
def test_random_rules_match_reference_replay(spark, rules):
    table, log, rules_by_method, expected = generate_random_case(spark, rules)
    replayed = apply_change_log(table, log, rules_by_method)
    assert [row.asDict() for row in sorted(replayed.collect())] == expected


@pytest.mark.usefixtures("tiny_blocks")
@few_examples
@given(rules=rule_sets)
def test_splitting_hot_keys_into_blocks_preserves_result(spark, rules):
    table, log, rules_by_method, expected = generate_random_case(spark, rules)
    replayed = apply_change_log(table, log, rules_by_method)
    assert [row.asDict() for row in sorted(replayed.collect())] == expected


@pytest.mark.parametrize("commands", [512, 513, 40_000])
def test_rounding_is_independent_of_command_count(spark, commands):
    percents_by_name = {
        "near 100": [24.0, -6.0, 18.0],
        "there and back": [900.0] * 309 + [-90.0] * 203,
    }
    rows = [
        (1, "near 100", 72.70569896350756, 0, True),
        (2, "there and back", 0.001, 0, True),
    ]
    log = [
        (2 * seq + offset, name, "price_percent", percent, None)
        for offset, (name, percents) in enumerate(percents_by_name.items())
        for seq, percent in enumerate(percents + [0.0] * (commands - len(percents)))
    ]
    table = make_dataframe(spark, rows, STOCK_SCHEMA)
    expected = reference_replay(
        [dict(zip(table.columns, row)) for row in rows], log, STOCK_RULES
    )

    replayed = sorted(
        products.replay(table, make_dataframe(spark, log, LOG_SCHEMA)).collect()
    )

    assert [row.asDict() for row in replayed] == expected
    assert replayed[0].price < 100 and math.isfinite(replayed[1].price)


@pytest.mark.parametrize(
    "ways", [[], ["tiny_blocks"], ["tiny_blocks", "salted_joins"]], ids=str
)
def test_price_history_matches_reference_replay_at_each_seq(spark, request, ways):
    for fixture_name in ways:
        request.getfixturevalue(fixture_name)
    rng = random.Random(1)
    methods = ["price_percent"] * 20 + ["quantity_add"] * 9 + ["price_abs"]
    commands_by_name = {
        "there and back": [("price_percent", 1e12)] * 31
        + [("price_percent", -99.9)] * 20,
        "overflowing": [
            ("price_percent", percent) for percent in [1e200] * 20 + [-100.0, 5.0] * 9
        ],
        "mixed": [(rng.choice(methods), rng.uniform(-30, 40)) for _ in range(100)],
    }
    log = [
        (len(commands_by_name) * seq + offset, name, *command, None)
        for offset, (name, commands) in enumerate(commands_by_name.items())
        for seq, command in enumerate(commands)
    ]
    lots = [
        (name, price)
        for name in commands_by_name
        for price in (0.001, 0.001, 72.7, 1.1, 9.0, 0.0, None)
    ]
    table = make_dataframe(
        spark, [(n, *lot, 0, True) for n, lot in enumerate(lots)], STOCK_SCHEMA
    )

    def get_price_as_of(lot: dict, seq: int) -> float | None:
        log_prefix = [command for command in log if command[0] <= seq]
        return reference_replay([lot], log_prefix, STOCK_RULES)[0]["price"]

    history = product_history.change_history(
        table, make_dataframe(spark, log, LOG_SCHEMA)
    )

    assert sorted(collect_rows(history.select("id", "seq", "price"))) == sorted(
        (lot.id, seq, get_price_as_of(lot.asDict(), seq))
        for lot in table.collect()
        for seq, name, *_ in log
        if name == lot.name
    )


@pytest.mark.parametrize("rules", [STOCK_RULES, products.NO_BACKORDER_RULES])
@pytest.mark.usefixtures("salted_joins", "tiny_blocks")
def test_replay_scans_large_log_twice(spark, stock, log, rules):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    products.replay(stock, log.mapInArrow(count_rows, LOG_SCHEMA), rules).collect()
    assert rows_read.value == 2 * len(COMMANDS)


def test_quantity_overflow_raises_only_when_it_affects_output(spark, stock, log):
    stock = stock.withColumn("category", F.lit("all"))
    skipped_commands = [
        (19, "ghost", "quantity_add", 1e19, None),
        (20, "rug", "quantity_sub", 1e300, None),
    ]
    skipped_commands += [
        (seq, "phantom", "quantity_sub", 9e18, None) for seq in (21, 22)
    ]
    for plan in (
        products.replay,
        partial(products.replay, rules=products.NO_BACKORDER_RULES),
        change_audit.replay_balance,
        product_history.change_history,
        product_history.stock_shortfalls,
    ):
        assert_rows(
            plan(stock, make_dataframe(spark, COMMANDS + skipped_commands, LOG_SCHEMA)),
            collect_rows(plan(stock, log)),
        )

    overflowing_log = make_dataframe(
        spark, [(1, "mat", "quantity_add", 1e19, None)], LOG_SCHEMA
    )
    with pytest.raises(Exception, match="OVERFLOW"):
        products.replay(stock, overflowing_log).collect()


def test_command_outcomes_match_expected(stock, log):
    skip_reasons = {9: "already_removed", 12: "unknown_method", 17: "bad_param"}
    skip_reasons |= {13: "unknown_name", 18: "unknown_name"}
    expected = [(seq, reason, 0) for seq, reason in skip_reasons.items()]
    expected += [
        (seq, "applied", 2 if seq <= 3 else 1)
        for seq in range(1, 19) - skip_reasons.keys()
    ]
    assert_rows(change_audit.command_outcomes(stock, log), expected)


def test_net_changes_match_expected(log):
    assert_rows(
        change_audit.net_changes(log),
        [
            ("lamp", False, None, 1.5, -3, True, 3),
            ("desk", False, 8.0, 0.5, 4, None, 4),
            ("rug", True, None, None, None, None, None),
            ("vase", False, None, 1.1, 0, False, 2),
            ("ghost", False, None, 1.0, 5, None, 1),
            ("pen", False, None, 0.0, 0, None, 3),
        ],
    )


def test_replay_balance_matches_expected(stock, log):
    stock = stock.withColumn("category", F.when(F.col("id") <= 4, "large"))
    assert_rows(
        change_audit.replay_balance(stock, log),
        [("large", 4, 1, 3, 3, 17, 9, -2, 6), (None, 4, 0, 4, 2, 7, 0, 0, 7)],
    )


@pytest.mark.usefixtures("tiny_blocks")
def test_interleaved_parts_of_skewed_log_can_be_pruned_independently(spark):
    percent_commands = [
        (seq, "pen", "price_percent", 1.0, None) for seq in range(0, 200, 2)
    ]
    other_commands = [
        (41, "pen", "price_abs", 5.0, None),
        (199, "pen", "quantity_add", 1.0, None),
    ]
    table = make_dataframe(spark, [(1, "pen", 20.0, 0, True)], STOCK_SCHEMA)
    replay = ChangeLogReplay(STOCK_RULES, table.schema)

    effect_dfs = [
        replay.effects(make_dataframe(spark, part, LOG_SCHEMA))
        for part in (percent_commands, other_commands)
    ]
    replayed = replay.apply(table, union_all(map(replay.prune, effect_dfs)))

    assert_rows(
        replayed.select("price", "quantity", "update_counter"), [(5 * 1.01**79, 1, 102)]
    )


@pytest.mark.usefixtures("tiny_blocks")
def test_zero_price_stays_zero_when_scale_factors_overflow(spark):
    table = make_dataframe(spark, [(1, "pen", 0.0, 0, True)], STOCK_SCHEMA)
    log = make_dataframe(
        spark,
        [(seq, "pen", "price_percent", 1e200, None) for seq in range(40)],
        LOG_SCHEMA,
    )
    assert_rows(apply_change_log(table, log, STOCK_RULES, ["price"]), [(0.0,)])


def test_supports_custom_column_names(spark):
    table = make_dataframe(
        spark, [(1, "a", 5, 10)], "lot INT, sku STRING, units BIGINT, hits BIGINT"
    )
    commands = [(2, "a", "ship", 9), (1, "a", "ship", -1)]
    log = make_dataframe(
        spark, commands, "at INT, sku STRING, method STRING, param_num DOUBLE"
    )
    rules = {"ship": Rule(Action.SUBTRACT, "units", floor=0)}
    column_names = {"key": "sku", "seq": "at", "row_id": "lot", "counter": "hits"}
    assert_rows(apply_change_log(table, log, rules, **column_names), [(1, "a", 0, 12)])


@pytest.mark.parametrize(
    "rule",
    [
        {"action": "multiply", "target": "price"},
        {"action": "set"},
        {"action": "delete", "target": "price"},
        {"action": "flag", "target": "is_available", "floor": 0},
        {"action": "set", "target": "prize"},
        {"action": "scale", "target": "quantity"},
        {"action": "flag", "target": "price"},
    ],
)
def test_rejects_invalid_rules(stock, log, rule):
    with pytest.raises(ValueError):
        apply_change_log(stock, log, {"method": Rule(**rule)})


def test_stock_as_of_ignores_later_deletes(stock, log):
    snapshot = products.get_stock_as_of(stock, log, 4).filter("id IN (3, 4)")
    assert_rows(
        snapshot, [(3, "desk", 100.0, 2, False, 1, 4), (4, "rug", 10.0, 9, True, 0, 4)]
    )


@pytest.mark.parametrize("after", [False, True])
def test_interrupted_merge_resumes_from_last_commit(spark, tmp_path, stock, log, after):
    with stop_at_commit(2, after), pytest.raises(Stopped):
        products.merge_change_log(Store(spark, str(tmp_path)), stock, log, batches=3)

    store = Store(spark, str(tmp_path))
    assert store.progress["last_seq"] == (12 if after else 6)
    expected_snapshot = products.get_stock_as_of(
        stock, log, store.progress["last_seq"]
    ).drop("as_of_seq")
    assert_rows(store.read(PRODUCTS), collect_rows(expected_snapshot))

    for _ in range(2):
        products.merge_change_log(store, stock, log, batches=1)
        assert_rows(store.read(PRODUCTS), EXPECTED_CLOSING_STOCK)


def test_merge_applies_new_commands_and_rejects_late_arrivals(
    spark, tmp_path, stock, log
):
    store = Store(spark, str(tmp_path))
    products.merge_change_log(store, stock, log.filter("seq <= 9"), batches=1)
    products.merge_change_log(store, stock, log.filter("seq <> 13"), batches=1)
    assert_rows(store.read(PRODUCTS), EXPECTED_CLOSING_STOCK)

    with pytest.raises(
        products.LateCommandsError, match="1 commands before position 18"
    ):
        products.merge_change_log(store, stock, log, batches=1)
