"""Label market share on Spark.

From weekly and daily consumption facts, a chart calendar, ownership rights and a
versioned label hierarchy, this package computes each label's weekly and year-to-date
volumes and shares, seasonal forecasts to the end of the chart year, and weekly
breakdowns by genre, album and artist.  Every builder is a plain function from
DataFrames to a DataFrame; ``chartshare.plans`` keeps the published tables current.
"""

from chartshare.settings import Settings, DEFAULTS

__all__ = ["Settings", "DEFAULTS"]
