"""Connected components: right for any shape of graph, in few and short rounds."""

import random

from pyspark.sql import functions as F

from tillhouse.llm.components import connected_components


def smallest_reachable(links: list[tuple[int, int]]) -> dict[int, int]:
    low = {n: n for link in links for n in link if link[0] != link[1]}
    for _ in low:
        for a, b in links:
            if a != b:
                low[a] = low[b] = min(low[a], low[b])
    return low


def test_components_of_chains_stars_and_rings(spark):
    draw = random.Random(3)
    names = draw.sample(range(1000), 60)
    links = [(names[i], names[i + 1]) for i in range(20)]  # a chain
    links += [(names[25], names[i]) for i in range(26, 40)]  # a star, its centre anywhere in the order
    links += [(names[i], names[40 + (i - 39) % 10]) for i in range(40, 50)]  # a ring
    links += [(names[55], names[55]), (names[56], names[57]), (names[57], names[56]), (names[56], names[57])]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component_id for r in found} == smallest_reachable(links)


def test_a_graph_of_stars_takes_few_tasks(spark):
    """The driver holds something of every task, so rounds read their arcs no more often than they need."""
    links = spark.range(1, 200, 1, 8).select(F.col("id").alias("a"), (F.col("id") % 7 * 1000).alias("b"))
    context = spark.sparkContext
    context.setJobGroup("components", "few tasks")
    try:
        connected_components(links)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        context.setLocalProperty("spark.job.description", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("components") for s in tracker.getJobInfo(job).stageIds]
    assert 0 < sum(s.numCompletedTasks for s in stages if s) <= 45
