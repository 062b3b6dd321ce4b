"""terrafold: Spark jobs for community land-monitoring data.

Survey submissions, field observations, patrol files, forest and change-detection
alerts are read as tables of landed rows, normalised into keyed records, merged
into warehouse tables and summarised, all as DataFrame transformations.
"""

__version__ = "0.1.0"
