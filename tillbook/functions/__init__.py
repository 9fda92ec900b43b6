"""Business rules as Spark SQL expressions.

The helpers take and return SQL expression strings, so rules can be defined as module constants
and a projection of dozens of rules can be sent to Spark in a single call.
"""
