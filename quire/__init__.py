"""quire: questionnaire analytics on Spark.

Flattens versioned XML questionnaire definitions into codebooks, turns wide JSON
response files into a long fact decoded to option text, audits what changed between
questionnaire versions and publishes each survey's latest variable catalogue, for many
surveys at once, in batch or incrementally as files arrive.

Every job is a function from DataFrames to DataFrames; only ``quire.sources`` (readers and
writers), ``quire.plans.incremental`` and ``quire.streaming`` touch storage.
"""

__version__ = "0.1.0"
