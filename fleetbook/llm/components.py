"""Connected components of a graph of any size, as repeated joins.

Alternates the two star operations of Kiveris et al. (2014), "Connected
Components in MapReduce and Beyond": every node tells its larger neighbours,
then its smaller ones, the smallest node it knows. The edges end as one star
around the smallest node of each component after a number of steps that grows
with the logarithm of the graph's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbook.llm.common import written_at
from fleetbook.sources.store import remove_own


class _Stars:
    """The two star operations; what a round has written is removed once the next one is there.

    The smallest neighbour of each node is written before it is joined back. Both sides of the
    join are then plain tables, so Spark can split the partition that holds the centre of a large star.
    """

    def __init__(self, links: DataFrame):
        self.spark, self.used = links.sparkSession, []
        self.edges, self.path = written_at(links, "links")

    def _least(self, rows: DataFrame) -> DataFrame:
        least, path = written_at(rows, "least")
        self.used.append(path)
        return least

    def _write(self, edges: DataFrame) -> None:
        self.used.append(self.path)
        self.edges, self.path = written_at(edges.distinct(), "stars")
        for path in self.used:
            remove_own(self.spark, path)
        self.used = []

    def larger(self) -> None:
        edges = self.edges
        both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = self._least(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")))
        self._write(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))

    def smaller(self) -> None:
        least = self._least(self.edges.groupBy("u").agg(F.min("v").alias("m")))
        self._write(self.edges.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                    .union(least.select("u", F.col("m").alias("v"))))


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns ``u`` and ``v``, both long).

    ``root`` is the smallest node of the component. Self-links, repeated links
    and links with a null end change nothing; a node without any other link is
    not returned.
    """
    edges = links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    stars = _Stars(edges)
    before, now = None, _summary(stars.edges)
    while before != now:
        stars.larger()
        stars.smaller()
        before, now = now, _summary(stars.edges)
    edges = stars.edges
    roots = edges.select(F.col("v").alias("node")).distinct()
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
            .union(roots.select("node", F.col("node").alias("root"))))
