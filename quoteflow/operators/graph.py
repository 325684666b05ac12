"""The city graph: neighborhoods as vertices, adjacency as edges, hops as distance.

The graph is undirected and unweighted.  Its vertices are the distinct
neighborhood names, compared exactly.  Consecutive positions of the
neighborhood chain are adjacent, which keeps the graph connected; the links
table adds more adjacencies.

Distances are computed by a multi-source breadth-first search written as
DataFrame joins: each round joins the current frontier to the adjacency list,
and removes the pairs already reached.  In an undirected graph a neighbor of a
vertex at distance ``d`` is at ``d - 1``, ``d`` or ``d + 1``, so a round only
needs to subtract the last two levels, never the whole visited set; a round
costs work proportional to its frontier.  Every level is written as a Parquet
table in the shared checkpoint folder, which cuts the lineage (an executor loss
recomputes one level, never the whole search).  Names repeat so often there that
millions of pairs fit into a small file, so the number of rows and not the file
size decides whether a later join may broadcast them.  The search itself never
broadcasts: every round would send its tables through the driver once more.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quoteflow.operators.hub_labels import hub_labels
from quoteflow.workspace import new_work_dir, shuffled_if_long

# A distance table with more rows than this is replaced by hub labels.
MOST_PAIRS = 50_000_000


def vertices(neighborhoods: DataFrame) -> DataFrame:
    """The distinct neighborhood names, column ``name``."""
    return neighborhoods.select("name").where(F.col("name").isNotNull()).distinct()


def chain_edges(neighborhoods: DataFrame) -> DataFrame:
    """Links between the names at positions ``k`` and ``k + 1``."""
    a = neighborhoods.select(F.col("pos").alias("a_pos"), F.col("name").alias("src"))
    b = neighborhoods.select(F.col("pos").alias("b_pos"), F.col("name").alias("dst"))
    return a.join(b, b["b_pos"] == a["a_pos"] + 1).select("src", "dst")


def city_edges(neighborhoods: DataFrame, links: DataFrame) -> DataFrame:
    """Undirected edge set ``src < dst`` (code-point order): no loops, no repeats.

    A name held by two positions is one vertex, so a chain link between equal
    names is a loop and is dropped.  Links naming no neighborhood are ignored.
    """
    names = vertices(neighborhoods)
    known_links = (
        links.select("src", "dst")
        .join(names.withColumnRenamed("name", "src"), "src", "left_semi")
        .join(names.withColumnRenamed("name", "dst"), "dst", "left_semi")
    )
    both = chain_edges(neighborhoods).unionByName(known_links)
    return (
        both.where(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
        .distinct()
    )


def adjacency(edges: DataFrame) -> DataFrame:
    """Both directions of every undirected edge, columns ``via, next``."""
    forward = edges.select(F.col("src").alias("via"), F.col("dst").alias("next"))
    backward = edges.select(F.col("dst").alias("via"), F.col("src").alias("next"))
    return forward.unionByName(backward)


def next_places(neighborhoods: DataFrame, links: DataFrame) -> DataFrame:
    """``src, dst, distance`` for the pairs of neighborhoods at most one hop apart."""
    steps = adjacency(city_edges(neighborhoods, links)).select(F.col("via").alias("src"), F.col("next").alias("dst"), F.lit(1).alias("distance"))
    return steps.unionByName(vertices(neighborhoods).select(F.col("name").alias("src"), F.col("name").alias("dst"), F.lit(0).alias("distance")))


def _write_level(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write one search level as a Parquet table; return it read back and its row count.

    The count is observed while writing, so a level costs one job.
    """
    spark = df.sparkSession
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    rows = int(seen.get["rows"])
    return spark.read.schema("src string, dst string").parquet(path).hint("merge"), rows


def hop_distances(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Fewest edges from each source to every reachable vertex.

    ``sources`` has one column ``src`` naming vertices.  Returns
    ``src, dst, distance`` with one row per reachable pair, distance 0 from a
    source to itself.  Unreachable pairs have no row.
    """
    spark = edges.sparkSession
    root = new_work_dir(spark, "hop-distances")
    # The adjacency list is read once per round: fix it once.
    adjacency(edges).write.mode("overwrite").parquet(f"{root}/adjacency")
    adj = spark.read.schema("via string, next string").parquet(f"{root}/adjacency").hint("merge")
    start = sources.select("src").distinct().select("src", F.col("src").alias("dst"))
    level, total = _write_level(start, f"{root}/level=0")
    previous = level.limit(0)
    distance = 0
    while True:
        reached = (
            level.join(adj, level["dst"] == adj["via"])
            .select("src", F.col("next").alias("dst"))
            .distinct()
            .join(level.unionByName(previous).hint("merge"), ["src", "dst"], "left_anti")
        )
        reached, rows = _write_level(reached, f"{root}/level={distance + 1}")
        total += rows
        if rows == 0:
            break
        distance += 1
        previous, level = level, reached
    levels = [
        spark.read.schema("src string, dst string").parquet(f"{root}/level={d}").withColumn("distance", F.lit(d))
        for d in range(distance + 1)
    ]
    return shuffled_if_long(reduce(DataFrame.unionByName, levels), total)


def neighborhood_distances(neighborhoods: DataFrame, links: DataFrame) -> DataFrame:
    """Hop distance for every ordered pair of neighborhoods, 0 on the diagonal."""
    edges = city_edges(neighborhoods, links)
    sources = vertices(neighborhoods).select(F.col("name").alias("src"))
    return hop_distances(edges, sources)


def store_distances(neighborhoods: DataFrame, links: DataFrame, stores: DataFrame) -> DataFrame:
    """Hop distance from every store neighborhood to every neighborhood.

    Only the distinct store neighborhoods are searched from, so the table has
    ``store neighborhoods x neighborhoods`` rows: the lookup pricing joins.
    """
    edges = city_edges(neighborhoods, links)
    names = vertices(neighborhoods)
    sources = (
        stores.select(F.col("neighborhood").alias("src"))
        .join(names.withColumnRenamed("name", "src"), "src", "left_semi")
        .distinct()
    )
    return hop_distances(edges, sources)


def _fingerprints(*tables: DataFrame) -> tuple:
    """Row count and two order-independent hash sums of each table's content, in one job."""
    parts = []
    for i, df in enumerate(tables):
        h = F.xxhash64(*[F.col(c) for c in df.columns])
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("n"),
                F.sum(F.pmod(h, F.lit(2147483647))).alias("s"),
                F.bit_xor(h).alias("x"),
            ).select(F.lit(i).alias("table"), "n", "s", "x")
        )
    rows = reduce(DataFrame.unionByName, parts).collect()
    return tuple(sorted((r["table"], int(r["n"]), int(r["s"] or 0), int(r["x"] or 0)) for r in rows))


def _once(neighborhoods: DataFrame, links: DataFrame, stores: DataFrame, form: str, build) -> DataFrame:
    """``build()``, once per session for each content of these small tables."""
    memo = getattr(neighborhoods.sparkSession.sparkContext, "_quoteflow_distances", None)
    if memo is None:
        memo = neighborhoods.sparkSession.sparkContext._quoteflow_distances = {}
    tables = _fingerprints(neighborhoods.select("pos", "name"), links.select("src", "dst"), stores.select("neighborhood"))
    if form == "any":
        places, sellers = tables[0][1], min(tables[0][1], tables[2][1])
        form = "labels" if places * sellers > MOST_PAIRS else "table"
    if (form, tables) not in memo:
        memo[form, tables] = build[form]()
    return memo[form, tables]


def cached_store_distances(neighborhoods: DataFrame, links: DataFrame, stores: DataFrame) -> DataFrame:
    """``store_distances``, searched once per session for each content of its inputs.

    The distance table changes only when the neighborhoods, links or store
    neighborhoods change.  Those inputs are small (they do not grow with
    orders), so their content fingerprint costs one short job, and a search
    already run on the same content is reused: its levels stay as Parquet
    tables in the shared checkpoint folder.
    """
    return _once(neighborhoods, links, stores, "table", {"table": lambda: store_distances(neighborhoods, links, stores)})


def cached_place_distances(neighborhoods: DataFrame, links: DataFrame, stores: DataFrame) -> DataFrame:
    """What pricing looks distances up in: the table of store distances or, for large cities, hub labels.

    A city of 20,000 neighborhoods with stores in all of them would need 400
    million rows; labels stay short lists for each neighborhood.
    """
    build = {
        "table": lambda: store_distances(neighborhoods, links, stores),
        "labels": lambda: hub_labels(adjacency(city_edges(neighborhoods, links)), vertices(neighborhoods)),
    }
    return _once(neighborhoods, links, stores, "any", build)
