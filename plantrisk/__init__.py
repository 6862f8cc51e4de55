"""plantrisk: Spark-native flattening, deduplication, release and change tracking for
chemical-facility risk-plan filings.

Raw tables of filings, processes, industry codes, held chemicals, accident reports and released
chemicals become flat, analysis-ready datasets (``plantrisk.plans.datasets``), analytics over them
(``plantrisk.plans.analytics``), CSV releases and keyed release diffs (``plantrisk.plans.releases``)
and streaming maintenance jobs (``plantrisk.streaming``).
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
