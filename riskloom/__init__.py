"""Credit-risk labels, point-in-time features, models, evaluation and policy on Apache Spark."""

from riskloom.settings import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings"]
