"""DataFrame plans for tables and reports, organized by subject area.

Each module first defines DataFrame transformations that keep amounts as exact decimals. The
``(spark, data_dir)`` entry points at the end of the module run them on a directory of input tables
or, for reports, on a warehouse of published transactions.
"""
