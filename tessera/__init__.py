"""Event-sourced knowledge-graph analytics on Spark.

Ordered logs of edits, governance events, trust events and votes are folded
into graph tables (entities, properties, values, relations, spaces, members,
editors, subspaces, votes) and queried with DataFrame jobs.  Every operator
takes and returns DataFrames; the ``plans`` package wires them to tables on
disk and the ``streaming`` package keeps them current with Structured
Streaming.
"""

__version__ = "0.1.0"
