"""Groups of ids that share links, such as buyers with a common email."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .components import component_labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Group ``node`` values joined by shared ``link`` values, transitively.

    ``edges`` has columns ``node`` and ``link`` (a null link joins nothing).
    Returns ``node`` and ``component`` = the smallest node of its group.

    Every node is tied to the smallest node of each of its links, a minimum
    that is combined on the map side and stored, so that a link shared by very
    many nodes can be split.  Long chains take about log(n) rounds.
    """
    pairs = stored(edges.where("node is not null").select("node", "link").distinct(), "identity-pairs")
    lowest = stored(pairs.where("link is not null").groupBy("link").agg(F.min("node").alias("low")), "identity-lowest")
    labels = component_labels(pairs.join(lowest, "link").select("node", "low"), "node", "low")
    nodes = pairs.select("node").distinct()
    return nodes.join(labels, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
