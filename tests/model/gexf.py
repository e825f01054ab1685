"""GEXF parser for verifying exported graphs."""

from xml.etree import ElementTree

NAMESPACES = {"": "http://www.gexf.net/1.2draft"}


def parse_gexf(document: str):
    """Parse a directed GEXF graph into lists of ``(id, label)`` nodes and ``(source, target)`` edges."""
    graph = ElementTree.fromstring(document).find("graph", NAMESPACES)
    assert graph.get("defaultedgetype") == "directed"
    nodes = graph.findall("nodes/node", NAMESPACES)
    edges = graph.findall("edges/edge", NAMESPACES)
    assert len({edge.get("id") for edge in edges}) == len(edges)
    return (
        [(node.get("id"), node.get("label")) for node in nodes],
        [(edge.get("source"), edge.get("target")) for edge in edges],
    )
