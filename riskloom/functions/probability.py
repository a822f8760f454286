"""SQL expressions for probability transforms and the Kolmogorov tail probability."""

from riskloom.functions.sql import literal

LOGIT_MARGIN = 1e-7
LOG_LOSS_MARGIN = 1e-9
KOLMOGOROV_TERMS = 100

# Smaller p-values are reported as 0.
MIN_P_VALUE = 1e-300


def is_probability(value: str) -> str:
    """Check that a value is in [0, 1]. NaN also fails, because Spark orders it above every number."""
    return f"({value} >= 0 AND {value} <= 1)"


def clip_probability(p: str, margin: float) -> str:
    """Clip a non-null probability to ``[margin, 1 - margin]``."""
    return f"least(greatest({p}, {literal(margin)}), {literal(1 - margin)})"


def logit(p: str) -> str:
    """Convert a probability to log-odds, clipping it so the result is finite at 0 and 1."""
    clipped = clip_probability(p, LOGIT_MARGIN)
    return f"ln({clipped} / (1 - {clipped}))"


def sigmoid(log_odds: str) -> str:
    """Convert log-odds to a probability."""
    return f"(1 / (1 + exp(-({log_odds}))))"


def softplus(value: str) -> str:
    """Compute ``ln(1 + exp(value))`` without overflow: the log loss of a non-defaulted loan with those log-odds."""
    return f"(greatest({value}, 0) + log1p(exp(-abs({value}))))"


def kolmogorov_tail(z: str) -> str:
    """Compute the asymptotic probability that a scaled Kolmogorov-Smirnov statistic exceeds ``z``."""
    series = (
        f"2 * aggregate(sequence(1, {KOLMOGOROV_TERMS}), 0D,"
        f" (total, k) -> total + pow(-1, k - 1) * exp(-2 * k * k * pow({z}, 2)))"
    )
    return f"CASE WHEN {z} < 0.1 THEN 1D WHEN {series} < {MIN_P_VALUE} THEN 0D ELSE least({series}, 1D) END"
