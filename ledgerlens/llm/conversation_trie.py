"""The prefix trie of conversations: what they share turn by turn, and what that saves.

A node is a distinct sequence of first turns.  Identical conversations are
collapsed first, to one weighted sequence with the list of its conversations,
so only distinct sequences are taken apart into prefixes.  Sequences that are
proper prefixes of others drop out of the leaves by an anti-join, and weighted
prefixes are summed before they are shuffled, so a first turn that millions of
conversations share costs a row for each task.

Nodes are named by a chained 128-bit hash of their turns; texts are hashed
where they are read and never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize

ROOT = bytes(16)
#: Ends of a sequence are joined into text for this many consecutive ids at a time.
END_IDS = 128

STEPS = "conv_id long, depth long, node binary, parent binary, n_bytes long, before long, is_end boolean"


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation and depth, from the root on; turns come sorted, so any length takes the same memory."""
    last = None

    def table(rows: list) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.bool_())
        names = [field.split()[0] for field in STEPS.split(", ")]
        return pa.record_batch({name: pa.array(column, kind) for name, kind, column in zip(names, kinds, zip(*rows))})

    for batch in batches:
        rows = []
        for conv_id, turn, n_bytes in zip(*(batch[c].to_pylist() for c in ("conv_id", "digest", "n_bytes"))):
            if last is None or last[0] != conv_id:
                if last:
                    rows.append((*last, True))
                last = (conv_id, 0, ROOT, None, 0, 0)
            if turn is not None:
                rows.append((*last, False))
                _, depth, node, _, own, before = last
                last = (conv_id, depth + 1, hashlib.blake2b(node + turn, digest_size=16).digest(), node, n_bytes, before + own)
        if rows:
            yield table(rows)
    if last:
        yield table([(*last, True)])


def _end_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined ids, whose pieces come in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for key, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
            if key == node:
                digest.update(b"," + ids.encode())
            else:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(ids.encode())
        if done:
            yield pa.record_batch(dict(zip(("node", "ends_sha256"), map(pa.array, zip(*done)))))
    if node is not None:
        yield pa.record_batch({"node": pa.array([node]), "ends_sha256": pa.array([digest.hexdigest()])})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie over (conv_id, turn, role, text).

    ``conversations`` may name further conv_ids, which have no turns; they end
    at the root.  Members of a node are the conversations that start with it.

    * conv_id: the smallest member, depth: the number of turns; both together name the node
    * parent_conv_id: the smallest member of the node one turn shorter (root: null)
    * n_convs: members, n_children: nodes one turn longer, n_leaves: childless nodes in the subtree
    * saved_tokens: text bytes saved in the subtree if each node's last text is kept once, not once per member
    * ends_sha256: hash of the ascending, comma-joined ids of the members that end here

    Turns are ordered by turn, null first; equal ones by a hash of role and
    text, so repeated rows are turns of their own.  Null roles and texts are
    empty.  Rows without a conv_id are ignored, as are other columns.  Without
    conversations there is no node.  The turns of one conversation pass
    through one task as a stream.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    rows = turns.select(F.col("conv_id").cast("long"), "turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("n_bytes"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    rows = rows.where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "digest")
    steps = materialize(rows.select("conv_id", "digest", "n_bytes").mapInArrow(_steps, STEPS), "trie-steps")

    # Identical conversations become one sequence, with the smallest of them standing for all.
    ends = steps.where("is_end").select("node", "conv_id", (F.col("before") + F.col("n_bytes")).alias("total"))
    sequences = ends.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"), F.first("total").alias("total"))
    sequences = materialize(sequences, "trie-sequences")
    prefixes = steps.where("not is_end").select("node").distinct()
    leaves = sequences.join(prefixes, "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    sequences = sequences.drop("node").join(leaves, "conv_id", "left")

    weighted = steps.drop("is_end").join(sequences, "conv_id")
    nodes = weighted.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"),
        F.first("parent").alias("parent"),
        F.first("before").alias("before"),
        F.sum("weight").alias("n_convs"),
        F.count("leaf").alias("n_leaves"),
        F.sum(F.col("weight") * (F.col("total") - F.col("before"))).alias("told"),
    )
    nodes = materialize(nodes, "trie-nodes")

    # Each node's text is kept on the path of its smallest member, which owns the node and all that follow on its path.
    owners = nodes.groupBy("conv_id").agg(F.min("before").alias("from"))
    owned = weighted.join(owners, "conv_id").select("node", (F.col("total") - F.greatest("before", "from")).alias("kept"))
    kept = owned.groupBy("node").agg(F.sum("kept").alias("kept"))

    pieces = ends.groupBy("node", F.floor(F.col("conv_id") / END_IDS).alias("piece")).agg(F.array_sort(F.collect_list("conv_id")).alias("ids"))
    pieces = pieces.select("node", "piece", F.concat_ws(",", F.transform("ids", lambda c: c.cast("string"))).alias("ids"))
    hashes = pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids").mapInArrow(_end_hashes, "node binary, ends_sha256 string")

    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    out = nodes.join(kept, "node", "left").join(children, "node", "left").join(hashes, "node", "left").join(above, "parent", "left")
    return out.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
        "n_leaves",
        (F.col("told") - F.coalesce("kept", F.lit(0))).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
