"""cardflow: clean, summarise and reconcile card-payment transactions on Spark.

The library turns landed transaction files into a raw layer with file
lineage (bronze), a deduplicated and validated layer (silver) and summary
tables (gold); it reconciles the layers, keeps an audit history of the
verdicts, feeds dashboard tiles and plans upkeep of the stored files.
Every step is a DataFrame transformation so that Catalyst can prune,
push down and fuse the work.
"""

__version__ = "0.1.0"
