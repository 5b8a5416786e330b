"""Test scalar functions on boundary values. Malformed inputs are synthetic."""

import pytest

from cityledger.functions import money
from cityledger.functions.sql import deduplicate_column_names, literal, quote
from tests.building import frame
from tests.comparing import table_to_rows


def test_ten_thousand_is_in_top_category_but_not_flagged_large(spark):
    expected = {
        None: (None, None, 0.0),
        999.0: ("Small", False, 999 * 0.2),
        1000.0: ("Medium", False, 200.0),
        10000.0: ("Large", False, 2000.0),
        10005.0: ("Large", True, 2001.0),
    }
    derived_exprs = [
        function("amount")
        for function in (money.amount_category, money.is_large, money.tax)
    ]
    amounts_df = frame(spark, [(amount,) for amount in expected], "amount DOUBLE")
    assert {
        amount: tuple(rest)
        for amount, *rest in table_to_rows(amounts_df.selectExpr("*", *derived_exprs))
    } == expected


@pytest.mark.parametrize(
    "value", ["it's", "back\\slash\\", "${java.version}", "a`b.c", "line\nbreak"]
)
def test_escapes_sql_literals_and_identifiers(spark, value):
    result = (
        spark.sql(f"SELECT {literal(value)}").toDF("a`b.c").selectExpr(quote("a`b.c"))
    )
    assert table_to_rows(result) == [(value,)]


def test_deduplicates_column_names_case_insensitively():
    assert deduplicate_column_names(["a", "A", "a_2", "b"], taken=["B"]) == [
        "a",
        "A_2",
        "a_2_2",
        "b_2",
    ]
