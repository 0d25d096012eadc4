"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents, messages, pages or
vectors: de-duplication by sentences, suffixes and shingles, language
identification, quality rules, benchmark decontamination, tokenisation, URL
filtering, WARC archives, quotation threads, nearest neighbours, ranked search and
the comparison of sources.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need not have
# this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
