"""Content triage on Spark.

Loads article deliveries (CSV) and image files into de-duplicated tables,
reads the printed text of images with a pluggable recogniser, labels every
item against a ranked keyword taxonomy and reports category ratios, daily
counts and the latest item per category across both sources.

Every entry point is a plain function over DataFrames or table paths; the
work is planned by Catalyst and runs on the executors.
"""

__version__ = "0.1.0"
