"""Connected components against brute force, and the jobs that they take."""

import random

from wardstats.operators.graph import connected_components


def _components(pairs):
    label = {i: i for i, _ in pairs}
    changed = True
    while changed:
        least = {}
        for i, key in pairs:
            least[key] = min(least.get(key, label[i]), label[i])
        changed = False
        for i, key in pairs:
            if least[key] < label[i]:
                label[i], changed = least[key], True
    return label


def test_small_and_large_relations(spark):
    rng = random.Random(5)
    pairs = [(f"{rng.randrange(400):03d}", rng.randrange(500)) for _ in range(450)]
    pairs += [(f"chain-{i:03d}", 1000 + j) for i in range(60) for j in (i, i + 1)]
    links = spark.createDataFrame([*pairs, (None, 1), ("alone", None)], "id string, key long").selectExpr("id", "if(key is null, null, struct(key, 'x' as kind)) as key")
    for in_one_task in (1000, 64):
        assert {r.id: r.component for r in connected_components(links, in_one_task).collect()} == _components(pairs)


def test_a_small_relation_takes_few_jobs(spark):
    links = spark.createDataFrame([(i, j) for i in range(500) for j in (i, i + 1)], "id long, key long")
    context = spark.sparkContext
    context.setJobGroup("components", "a long chain")
    try:
        assert {r.component for r in connected_components(links).collect()} == {0}
        assert len(context.statusTracker().getJobIdsForGroup("components")) <= 10
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
