"""Report text: currency and percent renderings of exact decimals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numeric import round_ratio

# Currency pattern: thousands separators, two decimals, no leading zero before the point.
CURRENCY_PATTERN = "#,###.00"


def currency_text(amount: Column, scale: int = 2) -> Column:
    """'$' + amount with ',' every three digits and two decimals; NULL stays NULL.

    The value is rounded half away from zero first, because ``format_number``
    itself rounds half to even: 1234567.895 gives '$1,234,567.90', -1234.5
    gives '$-1,234.50' and 0.5 gives '$.50'.
    """
    rounded = round_ratio(amount, F.lit(1), digits=2, num_scale=scale, den_scale=0, precision=38)
    return F.concat(F.lit("$"), F.call_function("format_number", rounded, F.lit(CURRENCY_PATTERN)))


def percent_text(value: Column) -> Column:
    """Plain decimal text followed by '%', e.g. '31.07%' or '-2.50%'."""
    return F.concat(value.cast("string"), F.lit("%"))


def format_report(df: DataFrame, money: list[str] = (), percent: list[str] = ()) -> DataFrame:
    """Render the named columns of a report as text, after it has been sorted.

    ``money`` columns become currency text ('$1,234.50'); ``percent`` columns
    become plain decimals followed by '%'. Sort before formatting: text does
    not order like the numbers it shows.
    """
    cols = {c: currency_text(F.col(c)) for c in money}
    cols.update({c: percent_text(F.col(c)) for c in percent})
    return df.withColumns(cols) if cols else df
