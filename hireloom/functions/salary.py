"""Conversion between numeric salary amounts and the free text shown on job boards."""

from hireloom.functions.numbers import round_half_up
from hireloom.functions.sql import let, literal, struct_of
from hireloom.functions.text import SPACE

_THOUSANDS = rf"(\d+(?:\.\d+)?){SPACE}*k(?!\w)"
_PLAIN_AMOUNT = r"(\d{4,6}(?:\.\d+)?)"


def format_salary_range(
    min_amount: str, max_amount: str, currency: str = "NULL", interval: str = "NULL"
) -> str:
    """Format a salary as ``GBP 30000-40000 / yearly``, ``30000+`` or ``40000``; null if both amounts are null."""
    bounds = struct_of(
        low=f"string({round_half_up(min_amount)})",
        high=f"string({round_half_up(max_amount)})",
    )
    range_text = let(
        "pay", bounds, "coalesce(pay.low || '-' || pay.high, pay.low || '+', pay.high)"
    )
    return f"concat(coalesce({currency} || ' ', ''), {range_text}, coalesce(' / ' || {interval}, ''))"


def format_gbp_salary(min_amount: str, max_amount: str, interval: str) -> str:
    """Format a salary as ``£30,000-40,000 / year`` or ``£40,000``; null unless the maximum is positive."""

    def format_amount(amount: str) -> str:
        return let(
            "pounds",
            amount,
            "if(pounds > 0, format_number(round(pounds, 3), '#,##0.###'), NULL)",
        )

    return f"concat('£', coalesce({format_amount(min_amount)} || '-', ''), {format_amount(max_amount)}, coalesce(' / ' || {interval}, ''))"


def extract_salary_amounts(text: str) -> str:
    """Extract salary amounts written as ``45k`` or as four to six digits, rounded to whole numbers."""
    normalized = f"replace(lower({text}), ',', '')"
    abbreviated_amounts = f"transform(regexp_extract_all({normalized}, {literal(_THOUSANDS)}), n -> round(double(n) * 1000))"
    plain_amounts = f"transform(regexp_extract_all({normalized}, {literal(_PLAIN_AMOUNT)}), n -> round(double(n)))"
    return f"concat({abbreviated_amounts}, {plain_amounts})"
