"""tramo: batch and streaming event analytics on Spark DataFrames.

The flagship job is road-section speed enforcement: decode camera messages,
cut each vehicle's readings into passes, average the speed of every pass,
ticket passes above the limit, attach the photo and licence plate of ticketed
passes and publish every verdict.  The same operators (decoding, grouping,
co-grouping, routing, windows, batched model calls, sinks) serve the smaller
jobs on temperature feeds, text files and city lists.

Modules
-------
``tramo.sources``    scans, message streams, message sinks, warehouse tables
``tramo.functions``  column expressions: JSON decode/encode, tokens, plates
``tramo.operators``  DataFrame -> DataFrame operators (grouping, windows, ...)
``tramo.plans``      the batch jobs, each a function of (spark, data_dir)
``tramo.streaming``  Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
