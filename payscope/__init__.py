"""payscope: pay-versus-performance valuation on Spark.

Cleans contract records, turns season statistics into pace-adjusted and
career features, groups players into archetypes, fits one pay model per
position with MLlib, and answers questions about the gap between predicted
and actual pay, all as DataFrame operators.
"""

__version__ = "0.1.0"
