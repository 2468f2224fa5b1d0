"""Numeric cleaning expressions shared by scores, confidences and salaries."""


def nan_to_null(number: str) -> str:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return f"nanvl({number}, double(NULL))"


def finite_or_null(number: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if(abs({number}) < double('inf'), {number}, NULL)"


def round_half_up(number: str) -> str:
    return f"floor({number} + 0.5D)"


def percent_score(number: str) -> str:
    """Round half up and clamp to 0..100, preserving nulls."""
    return f"int(CASE WHEN {number} < 0 THEN 0 WHEN {number} > 100 THEN 100 ELSE {round_half_up(number)} END)"


def rounded_percent(numerator: str, denominator: str) -> str:
    """Round ``100 * numerator / denominator`` half up in exact integer arithmetic; ``denominator`` must be positive."""
    return f"int((200L * ({numerator}) + ({denominator})) DIV (2L * ({denominator})))"


def percent_or_zero(numerator: str, denominator: str) -> str:
    """Return ``numerator`` as a percentage of ``denominator``, or 0 on division by zero or null input."""
    return f"coalesce(try_divide(100D * {numerator}, {denominator}), 0D)"
