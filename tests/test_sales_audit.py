from datetime import date, timedelta

from tallyshelf.plans import sales_audit
from tallyshelf.sources.tables import TABLE_SCHEMAS
from tests.support.compare import assert_rows
from tests.support.encoders import make_dataframe

SALES_SCHEMA = TABLE_SCHEMAS["book_sales"]


def test_join_fanout_matches_manual_calculation(spark):
    books = [
        ("a", "x"),
        ("a", "x"),
        ("a", None),
        ("b", "y"),
        ("unsold", "y"),
        ("unsold", "z"),
    ]
    sales = [
        (1, "a", 10.0, None, None),
        (2, "a", None, None, None),
        (3, "b", 1.0, None, None),
    ]
    audit = sales_audit.audit_join_fanout(
        make_dataframe(spark, books, "title STRING, author STRING"),
        make_dataframe(spark, sales, SALES_SCHEMA),
    )
    assert_rows(audit, [("a", 3, 1, 2, 6, 10.0, 20.0)])


def test_future_date_outlier_does_not_mark_other_sales_late(spark):
    dates = [str(date(2024, 3, 1) + timedelta(n // 30)) for n in range(300)]
    dates[4], dates[200] = "2032-01-01", "2024-03-02"
    sales = make_dataframe(
        spark, [(n, "a", 1.0, "web", day) for n, day in enumerate(dates)], SALES_SCHEMA
    )
    assert_rows(
        sales_audit.compute_arrival_delays(sales),
        [("web", 0, 299, 299.0), ("web", 5, 1, 1.0)],
    )
