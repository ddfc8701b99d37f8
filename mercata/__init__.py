"""mercata: a layered commerce warehouse and its analytics on Spark DataFrames.

Sub-packages: ``functions`` (column expressions), ``sources`` (tables, CSV,
events, warehouse), ``operators`` (clean-up, models, analytics, quality,
lineage), ``plans`` (jobs over a folder of tables) and ``streaming``
(incremental versions of the mart and checks).
"""

__version__ = "0.1.0"
