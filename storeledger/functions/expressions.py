"""Column expressions: normalizers, money arithmetic and text parsing.

All are built from Spark SQL functions, so they stay inside whole-stage
code generation and run on every row of a table without Python.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import codes

MONEY = "decimal(18,2)"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lookup(key: Column, table: dict[str, list[str]], default: Column) -> Column:
    """CASE WHEN key IN (...) THEN target ... ELSE default."""
    expr = None
    for target, names in table.items():
        cond = key.isin(names)
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return expr.otherwise(default)


def normalize_country(c, blank_as: str | None = "unknown") -> Column:
    """Trimmed country name; known aliases become the English name.

    Null or blank names become ``blank_as``.
    """
    c = col_(c)
    trimmed = F.trim(c)
    named = _lookup(F.lower(trimmed), codes.COUNTRY_ALIASES, trimmed)
    return F.when(c.isNull() | (trimmed == ""), F.lit(blank_as)).otherwise(named)


def vat_factor(country) -> Column:
    """VAT factor of a normalized country name (1.21 when unknown)."""
    country = col_(country)
    expr = None
    for name, factor in codes.VAT_FACTORS.items():
        cond = country == name
        expr = F.when(cond, F.lit(factor)) if expr is None else expr.when(cond, F.lit(factor))
    return expr.otherwise(F.lit(codes.DEFAULT_VAT_FACTOR))


def net_of_vat(gross, raw_country) -> Column:
    """Gross amount divided by the VAT factor of a raw country name, as double."""
    return col_(gross).cast("double") / vat_factor(normalize_country(raw_country))


def macro_channel(channel_id="channel_id", is_internal="channel_is_internal") -> Column:
    return (F.when(col_(channel_id) == codes.SITE_CHANNEL_ID, F.lit("site"))
            .when(col_(is_internal), F.lit("internal"))
            .otherwise(F.lit("marketplace")))


def payment_family(method) -> Column:
    """Provider family of a free-text payment method; 'other' when unknown or null."""
    return _lookup(F.lower(F.trim(col_(method))), codes.PAYMENT_FAMILIES, F.lit("other"))


def is_bank_transfer(method) -> Column:
    return F.lower(F.trim(col_(method))).isin(codes.PAYMENT_FAMILIES["bank"])


def is_credit_doc(type_id="type_id") -> Column:
    return col_(type_id).isin(codes.CREDIT_DOC_TYPES)


def is_debit_doc(type_id="type_id") -> Column:
    return col_(type_id).isin(codes.DEBIT_DOC_TYPES)


def is_valid_doc(state="state") -> Column:
    return ~col_(state).isin(codes.VOID_DOC_STATES)


def signed_amount(amount, type_id="type_id") -> Column:
    """Credit documents count as minus their absolute value."""
    amount = col_(amount)
    return F.when(is_credit_doc(type_id), -F.abs(amount)).otherwise(amount)


def money(c) -> Column:
    """Round half up to cents (decimal casts round half up)."""
    return col_(c).cast(MONEY)


def normalize_sku(c) -> Column:
    """Trimmed upper-case SKU; null, blank and '0' become null."""
    s = F.upper(F.trim(col_(c)))
    return F.when(s.isNull() | s.isin("", "0"), F.lit(None).cast("string")).otherwise(s)


def blank_to_null(c) -> Column:
    s = F.trim(col_(c))
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def micros_to_units(c) -> Column:
    """Ad cost in millionths to an exact decimal with six places."""
    return (col_(c).cast("decimal(24,0)") / F.lit(1000000)).cast("decimal(24,6)")


def safe_ratio(num, den) -> Column:
    """num / den as double, null when den is not positive."""
    den = col_(den)
    return F.when(den > 0, col_(num).cast("double") / den.cast("double"))


ORDER_NUMBER_PATTERN = r"(^|[^0-9])(7[0-9]{11})([^0-9]|$)"


def extract_order_number(c) -> Column:
    """First run of exactly 12 digits starting with 7, else null."""
    found = F.regexp_extract(col_(c), ORDER_NUMBER_PATTERN, 2)
    return F.when(found == "", F.lit(None).cast("string")).otherwise(found)


def parse_number(text, eu: Column | bool) -> Column:
    """Signed number text to decimal(18,2); '1.234,56' style when ``eu``.

    Unreadable text gives null (try_cast), never an error.
    """
    t = F.trim(col_(text))
    eu_text = F.replace(F.replace(t, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    if isinstance(eu, bool):
        chosen = eu_text if eu else t
    else:
        chosen = F.when(eu, eu_text).otherwise(t)
    return F.when(t == "", F.lit(None)).otherwise(chosen).try_cast(MONEY)


def first_of_month(c) -> Column:
    return F.trunc(col_(c), "month")


def any_of(conds) -> Column:
    return reduce(lambda a, b: a | b, conds)


def iso_year_week(day) -> Column:
    """ISO year * 100 + ISO week of a date: 2025-12-29 lies in 202601."""
    day = col_(day)
    return (F.date_part(F.lit("YEAROFWEEK"), day) * 100 + F.weekofyear(day)).cast("int")


def euro_text(amount) -> Column:
    """Amount as Italian reports show it, such as ``1.234,56 €``, whatever the machine's language."""
    return F.concat(F.translate(F.format_number(col_(amount), 2), ",.", ".,"), F.lit(" €"))
