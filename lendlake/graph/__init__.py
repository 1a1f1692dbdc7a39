"""Graph algorithms on share transfers between wallets.

The algorithms iterate joins and aggregations until convergence, writing each iteration to the
shared checkpoint directory. High-degree vertices need no special skew handling: incoming values are
pre-aggregated before the shuffle, and outgoing values go through joins whose skewed partitions
Spark can split.
"""
