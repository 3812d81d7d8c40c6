"""Connected components of an id-to-key membership relation.

Ids that share a key are linked; components are the transitive closure.
Rather than forming every pair of ids under a key, each round takes the
smallest label among a key's members and hands it back to those members. Each
id then also takes over the label of its label, so the distance that a label
travels doubles from round to round and even long chains settle in few rounds.
Each round's labels are checkpointed to keep the plan short.

A round takes many small jobs, and the driver keeps memory and threads for every
one of them. So relations that are no more than a part for one task are joined by
one task, without rounds.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: Memberships that one task joins; each takes some 300 bytes of memory meanwhile.
TASK_MEMBERSHIPS = 200_000
#: Tasks for any relation, and memberships for each further one: small relations take few tasks and files.
LEAST_TASKS, TASK_EDGES = 8, 50_000


def _join_in_task(batches):
    """The components of all memberships that the task gets."""
    parent, holder, schema = {}, {}, None

    def find(i):
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for batch in batches:
        kind = batch.schema.field("id").type
        schema = pa.schema([("id", kind), ("component", kind)])
        # A key may have several columns; its text can be looked up.
        for i, key in zip(batch.column("id").to_pylist(), map(repr, batch.column("key").to_pylist())):
            parent.setdefault(i, i)
            a, b = find(i), find(holder.setdefault(key, i))
            parent[max(a, b)] = min(a, b)
    if schema:
        yield pa.RecordBatch.from_pydict({"id": list(parent), "component": list(map(find, parent))}, schema=schema)


def connected_components(memberships: DataFrame, task_memberships: int = TASK_MEMBERSHIPS) -> DataFrame:
    """Label every id with the smallest id of its component.

    ``memberships`` has columns (id, key); an id may belong to several keys.
    Returns (id, component) for every id that appears. Up to ``task_memberships``
    distinct memberships are joined by one task, more of them in rounds.
    """
    edges = memberships.select("id", "key").where("id is not null and key is not null").distinct().checkpoint()
    count = edges.count()
    if count <= task_memberships:
        kind = edges.schema["id"].dataType
        return edges.coalesce(1).mapInArrow(_join_in_task, StructType([StructField("id", kind), StructField("component", kind)])).checkpoint()
    tasks = LEAST_TASKS + count // TASK_EDGES
    edges = edges.coalesce(tasks)
    labels = edges.select("id").distinct().withColumn("component", F.col("id"))
    while True:
        key_min = edges.join(labels, "id").groupBy("key").agg(F.min("component").alias("_k")).coalesce(tasks)
        offered = edges.join(key_min, "key").groupBy("id").agg(F.min("_k").alias("_new")).coalesce(tasks)
        # A label is itself an id, and what it was offered is at most what it has.
        target = offered.select(F.col("id").alias("_new"), F.col("_new").alias("_next"))
        nxt = labels.join(offered, "id").join(target, "_new").select("id", F.col("_next").alias("component"), (F.col("_next") < F.col("component")).alias("_moved"))
        nxt = nxt.coalesce(tasks).checkpoint()
        labels = nxt.select("id", "component")
        if nxt.filter(F.col("_moved")).isEmpty():
            return labels
