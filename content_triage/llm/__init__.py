"""Preparation of language-model training data on Spark: de-duplication,
quality and toxicity scoring, decontamination, tokenising and packing."""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with their code, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
