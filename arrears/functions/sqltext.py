"""DuckDB SQL fragments used by the reference SQL that states what a
report returns.

DuckDB divides and averages decimals as doubles, so exact half-up
quotients are written with 128-bit integer arithmetic instead.
"""

from __future__ import annotations


def cents(expr: str) -> str:
    """A DECIMAL(_, 2) expression as an exact integer count of hundredths."""
    return f"CAST(({expr}) * 100 AS HUGEINT)"


def exact_ratio(num: str, den: str, scale: int, precision: int = 20) -> str:
    """``round_half_up(num / den, scale)`` as DECIMAL(precision, scale) for
    two exact integer expressions; NULL when ``den`` is 0 or NULL."""
    n = f"CAST(({num}) AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    unit = "1" if scale == 0 else "0." + "0" * (scale - 1) + "1"
    return (f"CAST(CASE WHEN {d} = 0 THEN NULL ELSE CAST(sign({n}) * sign({d}) * "
            f"((2 * abs({n}) * {10 ** scale} + abs({d})) // (2 * abs({d}))) AS DECIMAL(38,0)) "
            f"* CAST('{unit}' AS DECIMAL(38,{scale})) END AS DECIMAL({precision},{scale}))")


def money_mean(column: str) -> str:
    """Half-up mean of a DECIMAL(18,2) column to six places."""
    return exact_ratio(cents(f"sum({column})"), f"count({column}) * 100", 6, 22)


def money_percent(num: str, den: str) -> str:
    """``num / den * 100`` of two money expressions, half-up to 2 places."""
    return exact_ratio(f"{cents(num)} * 100", cents(den), 2)


def count_percent(num: str, den: str) -> str:
    """``num / den * 100`` of two counts, half-up to 2 places."""
    return exact_ratio(f"({num}) * 100", den, 2)


def full_name(first: str, last: str) -> str:
    """Trimmed parts joined by one space, NULL or empty parts skipped."""
    return f"concat_ws(' ', nullif(trim({first}), ''), nullif(trim({last}), ''))"


def sar_text(expr: str) -> str:
    """ar-SA riyal text of a money expression (NULL as 0)."""
    v = f"round(COALESCE(({expr}), 0), 2)"
    return (f"(CASE WHEN {v} < 0 THEN '-' ELSE '' END || translate(format('{{:,.2f}}', abs({v})), "
            f"'0123456789,.', '٠١٢٣٤٥٦٧٨٩٬٫') || '\u00a0ر.س.')")
