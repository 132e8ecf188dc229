"""entroset: maximally informative k-itemset mining on Spark DataFrames.

The library turns raw article dumps, transaction files and free text into
transactions and feature lists, counts presence patterns of itemsets and
searches for the k features whose joint presence pattern has the highest
entropy, greedily over all rows or split by split with an exact global check.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
