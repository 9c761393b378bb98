"""Citation-graph jobs: connected components and PageRank.

The graph: nodes are patent numbers, edges the distinct ``(citing, cited)`` pairs of the
citation rows counted in forward citations (utility or reissue citing patents, both ids
normalised, cited id present), without self-citations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentlake.operators.graph import connected_components, pagerank
from patentlake.plans.model import PatentTables


def citation_edges(kept_citations: DataFrame) -> DataFrame:
    """Distinct ``src -> dst`` citation pairs without self-citations."""
    return (
        kept_citations.select(F.col("citing").alias("src"), F.col("cited").alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )


def citation_components(spark: SparkSession, root: str) -> DataFrame:
    """Each cited or citing patent with the least patent number of its component."""
    edges = citation_edges(PatentTables.at(spark, root).kept_citations)
    return connected_components(edges).select(
        F.col("node").alias("patent_no"), "component"
    )


def citation_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of patents over the citation graph."""
    edges = citation_edges(PatentTables.at(spark, root).kept_citations)
    return pagerank(edges).select(F.col("node").alias("patent_no"), "rank")


def build_inventor_collaboration_components(inventor_links: DataFrame) -> DataFrame:
    """Each linked inventor with the least inventor key of their collaboration component.

    Two inventors are connected when they share a patent.  Instead of every co-inventor
    pair, each inventor on a patent is joined to the patent's least inventor: a star per
    patent has the same connectivity and grows linearly with the links.  Inventors without
    co-inventors form components of their own.
    """
    links = inventor_links.select("pid", "inv_id").distinct()
    hub = links.groupBy("pid").agg(F.min("inv_id").alias("hub"))
    star = links.join(hub, "pid").where(F.col("inv_id") != F.col("hub")).select(
        F.col("inv_id").alias("src"), F.col("hub").alias("dst")
    )
    components = connected_components(star)
    inventors = links.select("inv_id").distinct()
    return inventors.join(
        components.select(F.col("node").alias("inv_id"), "component"), "inv_id", "left"
    ).select("inv_id", F.coalesce("component", "inv_id").alias("component"))


def inventor_collaboration_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of the co-inventor graph, labelled by the least inventor key."""
    return build_inventor_collaboration_components(PatentTables.at(spark, root).inventor_links)


def build_assignee_citation_pagerank(flows: DataFrame, clean_assignee: DataFrame) -> DataFrame:
    """PageRank of organisations over their citation flows, weighted by citation rows.

    An edge runs from the citing organisation to the cited one; self-citations are left
    out.  ``asg_id, assignee, rank``.
    """
    ranks = pagerank(flows, "citing_asg_id", "cited_asg_id", weight="citations")
    return ranks.select(F.col("node").alias("asg_id"), "rank").join(
        clean_assignee.select("asg_id", "assignee"), "asg_id"
    ).select("asg_id", "assignee", "rank")


def assignee_citation_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """Organisations ranked by influence in the organisation citation graph."""
    from patentlake.plans.networks import build_assignee_citation_flows

    t = PatentTables.at(spark, root)
    flows = build_assignee_citation_flows(t.kept_citations, t.patent_utility_temp, t.assignee_links)
    return build_assignee_citation_pagerank(flows, t.clean_assignee)


def class_citation_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """Subsection classes ranked by influence in the class-to-class citation graph.

    Edges run from citing to cited class, weighted by citation pairs; citations within a
    class are left out.  ``class_id, rank``.
    """
    from patentlake.plans.networks import build_citing_cited_class_flows

    t = PatentTables.at(spark, root)
    flows = build_citing_cited_class_flows(t.kept_citations, t.patent_cpc_level(3))
    ranks = pagerank(flows, "citing_class_id", "cited_class_id", weight="citations")
    return ranks.select(F.col("node").alias("class_id"), "rank")
