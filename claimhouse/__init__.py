"""A property and casualty insurance warehouse on Spark, with Bronze, Silver and Gold layers and reporting.

`entities` defines the five entities, and `plans.master.run_warehouse` loads them from the sources into the star
schema. `streaming` does the same in micro-batches. `quality`, `reports` and `models` consume the resulting tables.
"""

__version__ = "0.1.0"
