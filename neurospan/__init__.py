"""neurospan: feature preparation, neural-network training, model selection and
batch scoring expressed as Spark DataFrame jobs.

Subpackages
-----------
sources    readers, curation and sinks of the raw tables (labelled and blind rows,
           categorical lines, text logs, the model registry)
functions  column expressions: activations, weight hashing, array helpers
operators  DataFrame -> DataFrame building blocks: features, metrics, networks,
           the data-parallel trainer, selection and search grids
plans      whole jobs over a folder of tables, each a function of (spark, data_dir)
streaming  Structured Streaming jobs over metric feeds
"""

__version__ = "0.1.0"
