"""DataFrame -> DataFrame operators of the feed pipeline.

Each operator is a pure function of DataFrames (and a contract); I/O lives in sources/ and sinks/.
"""
