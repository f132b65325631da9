"""Connected components by iterative graph contraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, min_by, when, xxhash64

from wardbook.operators.joins import Lookup
from wardbook.sources.scratch import written


def label_components(
    nodes: DataFrame, node_col: str, edges: DataFrame, label_col: str
) -> DataFrame:
    """Add ``label_col`` to ``nodes``: a component ID that two nodes share if and only if a path connects them.

    ``node_col`` is a unique bigint ID, and ``edges`` has two columns of these IDs. Each iteration
    merges every node into a neighbour and continues with the edges between the merged nodes. The graph
    shrinks by a constant factor each time, so long paths need a logarithmic number of iterations.
    """
    edges = _deduplicate_links(edges.toDF("one", "other"))
    mappings: list[Lookup] = []
    while not edges.isEmpty():
        mapping = _merge_neighbours(edges, by_number=not mappings)
        mappings.append(mapping)
        edges = _deduplicate_links(
            _remap_merged_nodes(
                _remap_merged_nodes(edges, "one", mapping), "other", mapping
            )
        )

    labelled = nodes.withColumn(label_col, col(node_col))
    if not mappings:
        return labelled
    # Compose the mappings in reverse so that each join is only as large as that iteration's graph.
    composed = mappings.pop()
    for mapping in reversed(mappings):
        composed = Lookup(
            _remap_merged_nodes(
                mapping.table.toDF("start", "end"), "end", composed
            ).toDF("_node", "_into"),
            ["_node"],
        )
    return _remap_merged_nodes(labelled, label_col, composed)


def _deduplicate_links(edges: DataFrame) -> DataFrame:
    normalized = edges.select(
        least("one", "other").alias("one"), greatest("one", "other").alias("other")
    )
    return written(normalized.filter(col("one") != col("other")).distinct())


def _merge_neighbours(edges: DataFrame, by_number: bool) -> Lookup:
    """Map each node in ``edges`` to its merge target: two hops, each to the lowest-ranked of a node and its neighbours.

    Ranking by node ID collapses a star centred on its smallest node in one iteration. Ranking by hash
    prevents a path of ascending IDs from shrinking by only a node or two per iteration.
    """

    def rank(node_col: str) -> Column:
        return col(node_col) if by_number else xxhash64(node_col)

    directed_edges = edges.union(edges.select("other", "one")).toDF(
        "start", "neighbour"
    )
    min_neighbours = directed_edges.groupBy("start").agg(
        min_by("neighbour", rank("neighbour")).alias("neighbour")
    )
    target = when(rank("neighbour") < rank("start"), col("neighbour")).otherwise(
        col("start")
    )
    one_hop = Lookup(
        min_neighbours.select("start", target).toDF("_node", "_into"), ["_node"]
    )
    return Lookup(
        _remap_merged_nodes(one_hop.table.toDF("start", "end"), "end", one_hop).toDF(
            "_node", "_into"
        ),
        ["_node"],
    )


def _remap_merged_nodes(df: DataFrame, node_col: str, mapping: Lookup) -> DataFrame:
    """Replace each node ID in ``node_col`` with its merge target, leaving unmapped IDs unchanged."""
    joined = mapping.attach(df.withColumn("_node", col(node_col)), "left")
    return joined.withColumn(node_col, coalesce("_into", node_col)).select(*df.columns)
