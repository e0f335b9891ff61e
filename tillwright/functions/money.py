"""Exact decimal arithmetic for revenue."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillwright.schemas import MONEY_TYPE

MONEY_LIMIT = 10 ** (MONEY_TYPE.precision - MONEY_TYPE.scale)


def gross_revenue(price_col: str = "price", quantity_col: str = "quantity") -> Column:
    """Return price times quantity, with enough precision for any stored price and quantity."""
    return (col(price_col) * col(quantity_col)).cast("decimal(21,2)")


def net_revenue(
    price_col: str = "price",
    quantity_col: str = "quantity",
    discount_col: str = "discount",
) -> Column:
    """Return revenue after a fractional discount, rounded half away from zero to cents."""
    return F.round(
        gross_revenue(price_col, quantity_col) * (1 - col(discount_col)), 2
    ).cast("decimal(30,2)")


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, ignoring nulls. Return 0 if all values in the group are null."""
    return coalesce(F.sum(column), lit(0))
