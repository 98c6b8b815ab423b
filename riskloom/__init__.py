"""riskloom: Spark-native monitoring for rare-event (fraud) classifiers.

Operators take and return DataFrames: chronological slicing, data contracts,
class-weighted training, cost-based thresholds, explanations, feature / score /
target / performance drift, review decisions and lineage, in batch or as a
stream of arriving files.
"""

__version__ = "0.1.0"
