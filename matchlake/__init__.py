"""matchlake: football match feeds to a Spark warehouse and reports.

Layers: ``sources`` (landed tables, provider responses, the windowed fetch
source), ``functions`` (column helpers), ``operators`` (normalisation, models,
reports), ``plans`` (runnable jobs over a table folder) and ``streaming``
(incremental versions of the loads and reports).
"""
