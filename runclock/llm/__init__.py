"""Operators that turn raw text and web crawls into training data for language models.

This subpackage is optional: nothing else in the library imports it. ``README.md`` in this directory
describes the operators, and ``queries`` applies each to a directory of corpus tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
