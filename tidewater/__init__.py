"""tidewater: event-analytics operators for Spark batch tables and Structured Streaming.

The library is a set of plain functions that take and return DataFrames. Operators live in
``tidewater.operators``, readers and writers in ``tidewater.sources``, column expressions in
``tidewater.functions``, the named analytics jobs in ``tidewater.plans`` and the continuous
forms of those jobs in ``tidewater.streaming``.
"""

__version__ = "0.1.0"
