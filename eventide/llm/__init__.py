"""Operators for large text corpora used as training data.

Each module takes a ``documents`` DataFrame (``doc_id``, ``text`` and, where it
says so, ``lang`` or ``source``; other columns are ignored) and returns a
DataFrame. Functions named ``*_job`` take ``(spark, tables_dir)`` and apply the
operator to a whole table."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so that executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
