"""Models for segmentation, repeat purchases, returns, daily sales, routing and attribution.

Each job trains on historical data, scores a holdout period, and writes the ``model`` and a
``quality`` metrics CSV under ``<output>/<job name>``.
"""
