"""grantscope: a Spark engine for public grant ledgers.

It merges differently shaped funding feeds into one ledger, repairs their
commune codes, amounts and beneficiary ids, enriches each commune with
zoning, finance and income context, and publishes summaries, benchmarks,
ranked project lists and a beneficiary index.
"""

__version__ = "0.1.0"
