"""Monetary amounts as exact decimals, so sums do not depend on the order of addition."""


def round_to_cents(amount: str, digits: int = 26) -> str:
    """Cast an amount to `decimal(digits, 2)`, rounding half away from zero; null on overflow."""
    return f"try_cast({amount} AS decimal({digits}, 2))"
