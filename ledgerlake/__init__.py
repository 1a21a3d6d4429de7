"""ledgerlake: household-finance analytics as Spark DataFrame jobs.

Subpackages:

- ``sources``: readers for the raw inputs (transaction exports, lookup files,
  budget sheets, brokerage files, quotes) and the holdings snapshot sink.
- ``functions``: column expressions (text cleaning, money parsing, display
  formatting).
- ``operators``: DataFrame-to-DataFrame steps (tagging, outliers, monthly
  pivot, budget routing, holdings, dashboards, alerts, market statistics).
- ``plans``: end-to-end jobs over a folder of tables.
- ``streaming``: incremental refresh of results as new exports arrive.
"""

__version__ = "0.1.0"
