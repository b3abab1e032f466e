"""Reuse analytics for access traces on Spark.

A *trace* is a DataFrame of accesses with a unique time ``t`` and a ``key``. A *reuse range*
``(lo, hi)`` holds the times of two consecutive accesses to one key, and its *irr* (inter-reference
recency) is the number of distinct other keys in between.
"""

import sys

from pyspark import cloudpickle

from reusetrace.indexes.key_counts import KeyCountIndex
from reusetrace.indexes.line_index import LineIndex
from reusetrace.indexes.range_index import RangeIndex
from reusetrace.indexes.trace_store import TraceStore
from reusetrace.operators.distinct import range_distinct, range_irr
from reusetrace.operators.irr import reuse_distances, trace_irr
from reusetrace.operators.nesting import (
    largest_nested_range,
    nested_range_chains,
    range_overlap,
    range_relations,
)
from reusetrace.operators.ranges import (
    distinct_ranges,
    endpoint_keys,
    range_accesses,
    range_bounds,
    range_key_counts,
    scatter_ranges,
    validate_ranges,
)
from reusetrace.operators.reuse import (
    access_lists,
    paged_access_lists,
    ranges_from_lists,
    ranges_from_pieces,
    reuse_ranges,
)
from reusetrace.operators.trace import as_trace, sequence_trace, slice_trace
from reusetrace.plans.scratch import scratch_scope
from reusetrace.sources.layouts import write_text
from reusetrace.sources.long_lists import read_list_pieces
from reusetrace.sources.readers import (
    read_access_lists,
    read_numbered_trace,
    read_ranges,
    read_trace,
)

__all__ = [
    "KeyCountIndex",
    "LineIndex",
    "RangeIndex",
    "TraceStore",
    "access_lists",
    "as_trace",
    "distinct_ranges",
    "endpoint_keys",
    "largest_nested_range",
    "nested_range_chains",
    "paged_access_lists",
    "range_accesses",
    "range_bounds",
    "range_distinct",
    "range_irr",
    "range_key_counts",
    "range_overlap",
    "range_relations",
    "ranges_from_lists",
    "ranges_from_pieces",
    "read_access_lists",
    "read_list_pieces",
    "read_numbered_trace",
    "read_ranges",
    "read_trace",
    "reuse_distances",
    "reuse_ranges",
    "scatter_ranges",
    "scratch_scope",
    "sequence_trace",
    "slice_trace",
    "trace_irr",
    "validate_ranges",
    "write_text",
]

# Pickle task functions by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
