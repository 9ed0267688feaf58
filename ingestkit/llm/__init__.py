"""Preparing text corpora for language-model training, as Spark jobs.

Personal data and secrets, quality and licence checks, address filters, near-duplicates,
benchmark leaks, source mixing, and two binary file formats (token ids, web archives).  Each
operator takes and returns DataFrames; ``corpus_pipeline.py`` beside the package chains five of
them.
"""

from __future__ import annotations

import os
import sys


def _ship_code_unless_installed() -> None:
    """Executors import this package where PYTHONPATH names its folder, and their Python workers
    then keep word and token caches between tasks.  Elsewhere the code travels with each task."""
    from pyspark import cloudpickle

    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    if root not in os.environ.get("PYTHONPATH", "").split(os.pathsep):
        cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_unless_installed()
