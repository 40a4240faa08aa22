"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator over ordinary DataFrames: language identification, quality
rules, a quality classifier, near-duplicate groups, url filters, main-text extraction, source
mixing, sharding, nearest-neighbour search, byte-level BPE, packing into sequences, clustering and
dataset manifests.  ``queries`` applies them, with production parameters, to whole tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Ship the code with the tasks, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
