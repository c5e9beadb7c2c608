"""jobsight: a Spark-native job-market analytics library.

Fetched listing and posting pages become clean posting records; titles are
matched to an occupation taxonomy and priced from salary histograms; skills
are extracted from gated sentences; enriched batches are upserted into a raw
postings table (in batch or as a stream); and a star schema with its data
tests is published from the raw table.

Every operator is a function from DataFrames to a DataFrame.  The ``plans``
package wires operators to tables read from a directory, one job per report.
"""

__version__ = "0.1.0"
