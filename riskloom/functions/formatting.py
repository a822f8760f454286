"""SQL expressions that format numbers for reports, using a decimal point regardless of locale."""


def format_fixed(value: str, decimals: int) -> str:
    """Format a value to fixed decimals, rounding half up. Casting to scale 9 first removes floating-point noise."""
    return f"string(round(cast({value} AS decimal(38, 9)), {decimals}))"


def format_percent(fraction: str, decimals: int) -> str:
    """Format a fraction as a percentage, e.g. 7.50%."""
    return f"concat({format_fixed(f'100 * ({fraction})', decimals)}, '%')"
