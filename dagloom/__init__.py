"""Table lineage and workflow dependency analytics on Apache Spark.

The most common operators are re-exported here. See ``dagloom.operators`` for the full set,
``dagloom.plans`` for predefined queries over a directory of tables, and ``dagloom.jobs`` and
``dagloom.streaming`` for the jobs that write results.
"""

from dagloom.errors import CyclicGraphError, LineageError
from dagloom.operators.exports import decode_exports
from dagloom.operators.graph.cuts import break_cycles
from dagloom.operators.graph.cycles import cycle_groups
from dagloom.operators.graph.edges import graph_edges
from dagloom.operators.graph.paths import reachability
from dagloom.operators.graph.reduction import (
    edge_states,
    redundant_edges,
    transitive_reduction,
)
from dagloom.operators.graph.waves import execution_waves
from dagloom.operators.lineage import (
    dependency_table,
    minimal_dependencies,
    scan_corpus,
)
from dagloom.operators.parameters import resolve_variables
from dagloom.operators.upstreams import upstream_objects
from dagloom.scratch import scratch_scope
from dagloom.session import build_session
from dagloom.sources.graph_files import write_gexf, write_graph
from dagloom.sources.script_files import read_listed_scripts, read_scripts

__version__ = "0.1.0"

__all__ = [
    "CyclicGraphError",
    "LineageError",
    "break_cycles",
    "build_session",
    "cycle_groups",
    "decode_exports",
    "dependency_table",
    "edge_states",
    "execution_waves",
    "graph_edges",
    "minimal_dependencies",
    "reachability",
    "read_listed_scripts",
    "read_scripts",
    "redundant_edges",
    "resolve_variables",
    "scan_corpus",
    "scratch_scope",
    "transitive_reduction",
    "upstream_objects",
    "write_gexf",
    "write_graph",
]
