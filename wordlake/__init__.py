"""wordlake: event-driven text analytics on Spark over an object store held as tables.

Subpackages: ``functions`` (column expressions), ``sources`` (readers),
``operators`` (DataFrame operators), ``sinks`` (writers), ``plans`` (batch
jobs of (spark, tables folder)) and ``streaming`` (Structured Streaming jobs).
"""
