"""Text snippets for the DuckDB SQL that states what some analyses return.

The SQL is used to check the Spark results independently.  It keeps the same
exact-rounding rule: operands become integers (money in cents) and the ratio is
rounded half away from zero with integer division.
"""

from __future__ import annotations


def cents(expr: str) -> str:
    """Exact integer number of hundredths in a DuckDB decimal expression."""
    return f"CAST(({expr}) * 100 AS HUGEINT)"


def rounded(num: str, den: str) -> str:
    """``num / den`` in hundredths, rounded half away from zero, as DECIMAL(20,2).

    ``num`` and ``den`` are integer expressions whose ratio is the wanted value
    times 100.  NULL when either is NULL or ``den`` is zero.
    """
    n = f"CAST(({num}) AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    return (
        f"CAST(CAST(CASE WHEN {d} = 0 THEN NULL ELSE sign({n}) * sign({d}) * "
        f"((2 * abs({n}) + abs({d})) // (2 * abs({d}))) END AS DECIMAL(38,0)) * 0.01 "
        f"AS DECIMAL(20,2))"
    )


def mean_money(total: str, count: str) -> str:
    """Mean of money: ``total / count`` rounded once to cents."""
    return rounded(cents(total), count)


def pct(part: str, whole: str) -> str:
    """``100 * part / whole`` rounded once to two places (decimal operands)."""
    return rounded(f"10000 * {cents(part)}", cents(whole))


def month(expr: str) -> str:
    """First day of the month of a DuckDB date expression, as DATE."""
    return f"CAST(date_trunc('month', {expr}) AS DATE)"
