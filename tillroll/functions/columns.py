"""Column expressions.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation; none goes through Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schema import MISSING_TOKENS, MONEY, TIMESTAMP_FORMAT, UNKNOWN_MEMBER

# Leading or trailing run of Unicode white space (Java's White_Space property:
# tab, line breaks, space, no-break space and the other space separators).
_EDGE_WHITESPACE = r"(?U)^\s+|\s+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fail(message: str, value: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message), F.coalesce(value, F.lit("null"))))


def missing_to_null(c: Column | str, tokens: list[str] = MISSING_TOKENS) -> Column:
    """Null for an empty field or one written exactly as a missing-value token."""
    c = _col(c)
    return F.when((c == F.lit("")) | c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def strip_whitespace(c: Column | str) -> Column:
    """Remove white space of any kind from both ends; inner characters stay."""
    return F.regexp_replace(_col(c), _EDGE_WHITESPACE, "")


def trim_spaces(c: Column | str) -> Column:
    """Remove ordinary spaces (U+0020) only from both ends, as SQL ``trim`` does."""
    return F.trim(_col(c))


def quantity_is_bad(c: Column | str) -> Column:
    """True where the text is missing or no integer."""
    return _col(c).try_cast("long").isNull()


def price_is_bad(c: Column | str) -> Column:
    """True where the text is neither missing nor a number."""
    c = _col(c)
    return c.isNotNull() & c.try_cast("double").isNull()


def customer_id_is_bad(c: Column | str) -> Column:
    """True where the text is neither missing nor a whole number, with or without ``.0``."""
    c = _col(c)
    exact = c.try_cast("decimal(38,6)")
    return c.isNotNull() & (exact.isNull() | (exact != F.floor(exact)))


def invoice_time_is_bad(c: Column | str, fmt: str = TIMESTAMP_FORMAT) -> Column:
    """True where the text is missing or no existing time written as ``fmt``."""
    return F.try_to_timestamp(_col(c), F.lit(fmt)).isNull()


def parse_quantity(c: Column | str) -> Column:
    """Integer value of the text; a missing or non-integer quantity fails the query."""
    c = _col(c)
    return F.when(quantity_is_bad(c), _fail("quantity is not an integer: ", c)).otherwise(c.try_cast("long"))


def parse_price(c: Column | str) -> Column:
    """Decimal text as a double; null stays null and other text fails the query."""
    c = _col(c)
    return F.when(price_is_bad(c), _fail("unit price is not a number: ", c)).otherwise(c.try_cast("double"))


def parse_customer_id(c: Column | str) -> Column:
    """Integer value of text such as ``1000433.0``; null stays null, fractions fail."""
    c = _col(c)
    value = c.try_cast("decimal(38,6)").cast("long")
    return F.when(customer_id_is_bad(c), _fail("customer number is not an integer: ", c)).otherwise(value)


def parse_invoice_time(c: Column | str, fmt: str = TIMESTAMP_FORMAT) -> Column:
    """Zone-less timestamp of ``yyyy-MM-dd HH:mm:ss`` text; null passes, other text fails."""
    c = _col(c)
    parsed = F.to_timestamp_ntz(c, F.lit(fmt))
    return F.when(c.isNotNull() & parsed.isNull(), _fail("invoice time is malformed: ", c)).otherwise(parsed)


def is_cancellation(invoice_no: Column | str) -> Column:
    """True exactly when the invoice number starts with upper-case C; never null."""
    return F.coalesce(_col(invoice_no).startswith("C"), F.lit(False))


def unknown_member(customer_id: Column | str) -> Column:
    """Customer key as decimal text, or the UNKNOWN member for guest lines."""
    return F.coalesce(_col(customer_id).cast("long").cast("string"), F.lit(UNKNOWN_MEMBER))


def invoice_day(ts: Column | str) -> Column:
    """Calendar date of a zone-less timestamp."""
    return _col(ts).cast("date")


def line_amount(quantity: Column | str, unit_price: Column | str) -> Column:
    """Quantity times price to two places, halves away from zero.

    The product is scaled by 100 before rounding so that the result depends on
    the double value itself, not on its shortest decimal rendering
    (1 x 1.005 gives 1.0, 1 x 0.285 gives 0.28, -1 x 0.125 gives -0.13).
    """
    product = _col(quantity).cast("double") * _col(unit_price).cast("double")
    return F.round(product * F.lit(100.0), 0) / F.lit(100.0)


def surrogate_key(invoice_no, stock_code, invoice_date, line_seq, separator: str = "") -> Column:
    """Lower-case hex MD5 of the key parts written as text; null if any part is null."""
    parts = [
        _col(invoice_no),
        _col(stock_code),
        _col(invoice_date).cast("string"),  # as it stands: formatting would move it into the session's time zone
        _col(line_seq).cast("string"),
    ]
    if separator:
        joined = [parts[0]]
        for p in parts[1:]:
            joined += [F.lit(separator), p]
        parts = joined
    return F.md5(F.concat(*parts))


def latest_value(value: Column | str, order: Column | str) -> Column:
    """Aggregate: the value on the row with the greatest order among rows where both are set.

    Ties on the order take the greatest value.  Being a plain ``max`` over a
    struct, it aggregates partially on the map side, so a hot key costs no
    more than any other.
    """
    value, order = _col(value), _col(order)
    pick = F.when(value.isNotNull() & order.isNotNull(), F.struct(order.alias("at"), value.alias("value")))
    return F.max(pick).getField("value")


def calendar_parts(day: Column | str) -> dict[str, Column]:
    """Year, month, day, weekday (Sunday 0) and ISO week of a date, as longs."""
    d = _col(day)
    return {
        "year": F.year(d).cast("long"),
        "month": F.month(d).cast("long"),
        "day": F.dayofmonth(d).cast("long"),
        "day_of_week": (F.dayofweek(d) - 1).cast("long"),
        "iso_week": F.weekofyear(d).cast("long"),
    }


def is_weekend(day: Column | str) -> Column:
    """True on Saturday and Sunday."""
    return F.coalesce(F.dayofweek(_col(day)).isin(1, 7), F.lit(False))


def money(c: Column | str) -> Column:
    """A two-decimal amount as an exact decimal."""
    return _col(c).cast(MONEY)


def exact_sum(c: Column | str) -> Column:
    """Aggregate: exact decimal sum of two-decimal amounts (nulls skipped)."""
    return F.sum(money(c))
