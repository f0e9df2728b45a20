"""Table-agnostic DataFrame operators.

All operators assume that the data may be heavily skewed. A hot key is either reduced by partial
aggregation before the shuffle, or kept on the side of a join that Spark can split.
"""
