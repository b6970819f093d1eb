"""gearlake: a Spark-native warehouse and analytics library for auto-parts marketplace listings.

Fetched listing pages and listing records are turned into a bronze landing table, six typed silver
tables and four gold summaries; catalog search, listing detail, market KPIs, data-quality checks,
graph and model jobs run over them as DataFrame functions.
"""

__version__ = "0.1.0"
