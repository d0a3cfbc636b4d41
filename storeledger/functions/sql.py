"""SQL text for the same rules, used by the reference SQL of the queries.

The reference SQL is run by tests on DuckDB as an independent statement of
what a query returns; these helpers spell the shared code lists in SQL.
"""

from __future__ import annotations

from . import codes


def _in(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def country(col: str, blank_as: str | None = "unknown") -> str:
    """Normalized country of a raw country column."""
    key = f"lower(trim({col}))"
    whens = " ".join(f"WHEN {key} IN ({_in(names)}) THEN '{target}'"
                     for target, names in codes.COUNTRY_ALIASES.items())
    blank = "NULL" if blank_as is None else f"'{blank_as}'"
    return f"(CASE WHEN {col} IS NULL OR trim({col}) = '' THEN {blank} {whens} ELSE trim({col}) END)"


def vat(country_expr: str) -> str:
    whens = " ".join(f"WHEN {country_expr} = '{name}' THEN {factor}"
                     for name, factor in codes.VAT_FACTORS.items())
    return f"(CASE {whens} ELSE {codes.DEFAULT_VAT_FACTOR} END)"


def vat_of_raw(col: str) -> str:
    return vat(country(col))


def family(col: str) -> str:
    key = f"lower(trim({col}))"
    whens = " ".join(f"WHEN {key} IN ({_in(names)}) THEN '{fam}'"
                     for fam, names in codes.PAYMENT_FAMILIES.items())
    return f"(CASE {whens} ELSE 'other' END)"


def bank(col: str) -> str:
    return f"(lower(trim({col})) IN ({_in(codes.PAYMENT_FAMILIES['bank'])}))"


def macro(channel_id: str = "channel_id", internal: str = "channel_is_internal") -> str:
    return f"(CASE WHEN {channel_id} = 2 THEN 'site' WHEN {internal} THEN 'internal' ELSE 'marketplace' END)"


def sku(col: str) -> str:
    return f"(CASE WHEN upper(trim({col})) IN ('', '0') THEN NULL ELSE upper(trim({col})) END)"


def market_country(market_col: str) -> str:
    whens = " ".join(f"WHEN {market_col} = '{m}' THEN '{c}'" for m, c in codes.MARKET_COUNTRIES.items())
    return f"(CASE {whens} END)"
