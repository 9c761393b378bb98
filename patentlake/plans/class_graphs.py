"""One graph for each technology class, stored so that each can be read alone.

Layout: ``<out>/nodes/class_id=<id>/`` and ``<out>/edges/class_id=<id>/`` as Parquet.  Rows are sorted
into files by class, so a large class fills several files and small ones need one each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patentlake.plans.model import PatentTables
from patentlake.plans.networks import KEPT_CITATIONS_CTE_SQL
from patentlake.plans.outputs import BUILD_CTES_SQL
from patentlake.runtime import work_dir


def class_members(tables: PatentTables) -> DataFrame:
    """Distinct ``class_id, pid`` at both levels."""
    both = tables.patent_cpc_level(3).unionByName(tables.patent_cpc_level(4))
    return both.select("class_id", "pid").distinct()


def class_edges(tables: PatentTables, members: DataFrame) -> DataFrame:
    """Distinct ``class_id, kind, source, target`` of all graphs.

    ``invented`` leads from an inventor and ``owned`` from an organisation to a patent of the class;
    ``cites`` leads from a patent to another one, both of the class.
    """

    def links(links: DataFrame, kind: str, key: str) -> DataFrame:
        pairs = links.select("pid", F.col(key).alias("source")).distinct()
        return pairs.join(members, "pid").select("class_id", F.lit(kind).alias("kind"), "source", F.col("pid").alias("target"))

    numbers = tables.patent_utility_temp.select("patent_no", "pid")
    cites = (
        tables.kept_citations.where("citing != cited").distinct()
        .join(numbers.toDF("citing", "source"), "citing").join(numbers.toDF("cited", "target"), "cited")
        .where("source != target").select("source", "target").distinct()
        .join(members.withColumnRenamed("pid", "source"), "source")
        .join(members.withColumnRenamed("pid", "target"), ["class_id", "target"])
        .select("class_id", F.lit("cites").alias("kind"), "source", "target")
    )
    return reduce(DataFrame.unionByName, [
        links(tables.inventor_links, "invented", "inv_id"), links(tables.assignee_links, "owned", "asg_id"), cites,
    ])


def class_nodes(tables: PatentTables, members: DataFrame, edges: DataFrame) -> DataFrame:
    """``class_id, kind, id, name, name_first, name_last`` of all graphs, texts unchanged.

    All patents of a class with their titles; the inventors and organisations on its edges.
    """

    def entities(kind: str, edge: str, entity: DataFrame, key: str, **names: str) -> DataFrame:
        found = edges.where(F.col("kind") == edge).select("class_id", F.col("source").alias("id")).distinct()
        return shaped(found.join(entity.withColumnRenamed(key, "id"), "id"), kind, **names)

    def shaped(df: DataFrame, kind: str, **names: str) -> DataFrame:
        def text(column: str) -> Column:
            return (F.col(names[column]) if column in names else F.lit(None).cast("string")).alias(column)

        return df.select("class_id", F.lit(kind).alias("kind"), "id", *map(text, ("name", "name_first", "name_last")))

    titles = tables.patent_utility_temp.select(F.col("pid").alias("id"), "title")
    return reduce(DataFrame.unionByName, [
        shaped(members.withColumnRenamed("pid", "id").join(titles, "id"), "patent", name="title"),
        entities("organisation", "owned", tables.clean_assignee, "asg_id", name="assignee"),
        entities("inventor", "invented", tables.clean_inventor, "inv_id", name_first="name_first", name_last="name_last"),
    ])


def write_class_graphs(tables: PatentTables, out_root: str) -> None:
    """Write the nodes and edges of every class's graph into a folder that holds none yet."""
    members = class_members(tables).persist()
    try:
        edges = class_edges(tables, members)
        edges.repartitionByRange("class_id", "kind", "source", "target").write.partitionBy("class_id").parquet(
            f"{out_root}/edges"
        )
        nodes = class_nodes(tables, members, read_class_graphs(tables.spark, out_root, "edges"))
        nodes.repartitionByRange("class_id", "kind", "id").write.partitionBy("class_id").parquet(f"{out_root}/nodes")
    finally:
        members.unpersist()


def read_class_graphs(spark: SparkSession, out_root: str, part: str, class_id: int | None = None) -> DataFrame:
    """The ``nodes`` or ``edges`` of all graphs, or of one class's only, which reads no other files."""
    columns = {
        "edges": "kind string, source long, target long",
        "nodes": "kind string, id long, name string, name_first string, name_last string",
    }[part]
    rows = spark.read.schema(f"{columns}, class_id long").parquet(f"{out_root}/{part}")
    rows = rows.select("class_id", *(c for c in rows.columns if c != "class_id"))
    return rows if class_id is None else rows.where(F.col("class_id") == class_id)


def build_class_graphs(spark: SparkSession, root: str) -> DataFrame:
    """Write one graph per technology class for a recommendation service; return all edges."""
    out = work_dir(spark, "class-graphs")
    write_class_graphs(PatentTables.at(spark, root), out)
    return read_class_graphs(spark, out, "edges")


# ----- reference SQL ------------------------------------------------------------------------

BUILD_CLASS_GRAPHS_SQL = f"""{BUILD_CTES_SQL},{KEPT_CITATIONS_CTE_SQL},
M AS (SELECT class_id, pid FROM PC3 UNION SELECT class_id, pid FROM PC4)
SELECT class_id, 'invented' AS kind, inv_id AS source, pid AS target FROM PIL JOIN M USING (pid)
UNION SELECT class_id, 'owned', asg_id, pid FROM PAL JOIN M USING (pid)
UNION SELECT a.class_id, 'cites', a.pid, b.pid
FROM K JOIN T x ON x.patent_no = K.citing JOIN T y ON y.patent_no = K.cited
JOIN M a ON a.pid = x.pid JOIN M b ON b.pid = y.pid AND b.class_id = a.class_id
WHERE a.pid <> b.pid"""
