"""rowgate: contract-driven data quality gates on Spark DataFrames.

Declare a schema contract and a rule list; rowgate conforms raw rows to the
contract, reports schema drift, flags duplicate keys, tags each failing row
with its reasons, quarantines it, summarizes quality per run and builds
aggregates from the approved rows.  Every operator is a lazy function from
DataFrame to DataFrame built from Spark built-ins.
"""

__version__ = "0.1.0"
