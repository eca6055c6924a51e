"""fleetzones: vehicle GPS analytics on Spark.

Given taxi position feeds and a table of zones (areas and roads), the library
answers how many distinct vehicles gathered in each zone during a time window
and where each was last seen there, as a batch job, per window over a whole
span, or as a Structured Streaming query.  It also audits the feeds and the
zone table, profiles vehicles (trips, cadence, jumps), fits lines to road
geometry and trains, scores and evaluates linear regression models.

Everything is expressed with DataFrames, Spark SQL functions and MLlib; no
Python runs per row.
"""

__all__ = ["defaults"]
