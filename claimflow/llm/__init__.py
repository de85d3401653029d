"""Preparation of language-model training data: language identification, decontamination,
near-duplicate joins, quality and URL filters, mixing, sharding, chat formatting and main-text
extraction. Nothing outside this subpackage imports it."""

import sys

from pyspark import cloudpickle

# Tasks carry the functions they run, so workers need not have this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
