"""The trie of conversation openings: which conversations start alike, and what sharing their turns saves.

Each distinct sequence of first turns is a node. Its subtree totals come from
parallel tree contraction. A round rakes all leaves into their parents, then
splices out unary nodes no two of which are neighbours, so the number of rounds
grows with the logarithm of the tree's size and not with the longest
conversation. Spliced nodes get their totals afterwards, latest round first.

Both sides of its joins grow with the corpus, so they are merge joins: nothing
but the root is sent to every task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def prefix_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its depth and two 64-bit hashes each of the turns up to it and before it.

    ``turns`` has conv_id, turn, role and text. Turns are in order of ``turn``,
    NULL first, equal ones by role and text; a NULL role or text counts as
    empty. Rows without a conv_id are left out. Equal hashes at a depth mean
    equal openings: each turn is hashed together with its place.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = rows.withColumn("depth", F.row_number().over(order).cast("long"))
    for name, salt in (("a", 1), ("b", 2)):
        own = F.xxhash64(F.lit(salt), "depth", "role", "text")
        rows = rows.withColumn(f"own_{name}", own)
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({f"upto_{n}": F.bit_xor(f"own_{n}").over(upto) for n in "ab"})
    return rows.select(
        "conv_id",
        "depth",
        F.struct("depth", "upto_a", "upto_b").alias("opening"),
        F.struct(
            (F.col("depth") - 1).alias("depth"),
            F.col("upto_a").bitwiseXOR(F.col("own_a")).alias("upto_a"),
            F.col("upto_b").bitwiseXOR(F.col("own_b")).alias("upto_b"),
        ).alias("before"),
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"),
    )


def _nodes(prefixes: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per node: (node, parent, n_convs, words); a node is named by its smallest conversation and its depth."""
    found = prefixes.groupBy("opening").agg(
        F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
        F.first("before").alias("before"),
        F.first("words").alias("words"),
    )
    found = found.checkpoint()
    root = conversations.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    top = F.struct(F.col("conv_id"), F.lit(0).cast("long").alias("depth"))
    name = F.struct("conv_id", F.col("opening.depth").alias("depth"))
    # Every first turn hangs below the root, so only deeper ones look for their parent.
    first = found.where("opening.depth = 1").crossJoin(F.broadcast(root.select(top.alias("parent"))))
    parents = found.select(F.col("opening").alias("before"), name.alias("parent"))
    deeper = found.where("opening.depth > 1").join(parents.hint("merge"), "before")
    columns = [name.alias("node"), "parent", "n_convs", "words"]
    top_row = root.select(top.alias("node"), F.lit(None).cast("struct<conv_id:bigint,depth:bigint>").alias("parent"), "n_convs", F.lit(0).cast("long").alias("words"))
    return first.select(columns).unionByName(deeper.select(columns)).unionByName(top_row)


def subtree_sums(tree: DataFrame, values: list[str]) -> DataFrame:
    """Sums of ``values`` over every node's subtree, itself included: (node, values).

    ``tree`` has node, parent (NULL at a root), kids (its number of children)
    and the columns ``values``; node and parent may be of any type that can be
    joined. Each round is checkpointed.
    """
    carried = [f"up_{v}" for v in values]  # what spliced nodes between a node and its present parent add above it
    live = tree.select("node", "parent", "kids", *values, *[F.lit(0).cast("long").alias(c) for c in carried]).checkpoint()
    done, spliced, number = [], [], 0
    while not live.isEmpty():
        leaves = live.where("kids = 0")
        done.append(leaves.select("node", *values))
        raked = leaves.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            F.count(F.lit(1)).alias("gone"), *[F.sum(F.col(v) + F.col(c)).alias(f"of_{v}") for v, c in zip(values, carried)]
        )
        rest = live.where("kids > 0").join(raked.hint("merge"), "node", "left").select(
            "node",
            "parent",
            (F.col("kids") - F.coalesce("gone", F.lit(0))).alias("kids"),
            *[(F.col(v) + F.coalesce(f"of_{v}", F.lit(0))).alias(v) for v in values],
            *carried,
        ).checkpoint()
        # A node goes if its coin shows heads and its parent's shows tails: never two neighbours at once.
        heads = {c: F.pmod(F.xxhash64(F.lit(number), c), F.lit(2)) == 1 for c in ("node", "parent")}
        goes = F.coalesce((F.col("kids") == 1) & F.col("parent").isNotNull() & heads["node"] & ~heads["parent"], F.lit(False))
        chain = rest.where(goes).select(
            F.col("node").alias("parent"),
            F.col("parent").alias("above"),
            *[F.col(v).alias(f"of_{v}") for v in values],
            *[F.col(c).alias(f"of_{c}") for c in carried],
        )
        joined = rest.where(~goes).join(chain.hint("merge"), "parent", "left").checkpoint()
        spliced.append(
            joined.where("above is not null").select(
                F.col("parent").alias("spliced"), "node", *[(F.col(f"of_{v}") + F.col(c)).alias(f"of_{v}") for v, c in zip(values, carried)]
            )
        )
        live = joined.select(
            "node",
            F.coalesce("above", "parent").alias("parent"),
            "kids",
            *values,
            *[
                (F.col(c) + F.coalesce(F.col(f"of_{v}") + F.col(f"of_{c}"), F.lit(0))).alias(c)
                for v, c in zip(values, carried)
            ],
        )
        number += 1
    totals = _union(done) if done else tree.select("node", *values)
    for step in reversed(spliced):
        if step.isEmpty():
            continue
        late = step.join(totals.hint("merge"), "node").select(
            F.col("spliced").alias("node"), *[(F.col(v) + F.col(f"of_{v}")).alias(v) for v in values]
        )
        totals = totals.unionByName(late.checkpoint())
    return totals


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's comma-joined ids; rows arrive ordered by node and id, in any number of batches."""
    at, digest = None, None
    for rows in batches:
        out = []
        for node, ids in rows.groupby(["conv_id", "depth"], sort=False)["member"]:
            text = ",".join(map(str, ids)).encode()
            if node == at:
                digest.update(b"," + text)
                continue
            if at is not None:
                out.append((*at, digest.hexdigest()))
            at, digest = node, hashlib.sha256(text)
        yield pd.DataFrame(out, columns=["conv_id", "depth", "ends_sha256"])
    if at is not None:
        yield pd.DataFrame([(*at, digest.hexdigest())], columns=["conv_id", "depth", "ends_sha256"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct opening of the conversations in ``turns`` (conv_id, turn, role, text), as a node of their trie.

    Returns, per node: conv_id, the smallest of the conversations that start
    with it; depth, its number of turns, 0 for the root; parent_conv_id, NULL at
    the root; n_convs, how many conversations start with it; n_children;
    n_leaves, the nodes without children in its subtree; saved_tokens, the words
    that its subtree's turns repeat and a shared copy would save; ends_sha256, a
    digest of the ids, in ascending order and joined by commas, of the
    conversations that end there.

    ``conversations`` lists all conv_id, each once, so that those without a turn
    count at the root; without it, the ids in ``turns`` do. No conversation
    gives no node. Repeated turns are turns of their own.
    """
    if conversations is None:
        conversations = turns.select("conv_id").distinct()
    conversations = conversations.select("conv_id").where("conv_id is not null")
    prefixes = prefix_turns(turns).checkpoint()
    nodes = _nodes(prefixes, conversations).checkpoint()
    shared = F.col("n_convs") > 1
    kids = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"), F.count_if(shared).alias("kids")
    )
    tree = nodes.join(kids.hint("merge"), "node", "left").na.fill(0, ["n_children", "kids"]).checkpoint()
    # What a single conversation adds below its last shared turn is one branch with one leaf, which saves nothing.
    ends_here = F.when(F.col("n_children") == 0, 1).otherwise(F.col("n_children") - F.col("kids"))
    own = tree.where(shared).select(
        "node", "parent", "kids", ends_here.alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")
    )
    totals = subtree_sums(own, ["n_leaves", "saved_tokens"])
    alone = tree.where(~shared).select("node", F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"))
    counted = tree.select("node", "parent", "n_convs", "n_children").join(totals.unionByName(alone).hint("merge"), "node")
    ends = _ends(prefixes, nodes, conversations)
    nothing = hashlib.sha256(b"").hexdigest()
    return counted.select("node.*", F.col("parent.conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens").join(
        ends.hint("merge"), ["conv_id", "depth"], "left"
    ).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"),
    )


def _ends(prefixes: DataFrame, nodes: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per node at which a conversation ends, the digest of those conversations: (conv_id, depth, ends_sha256)."""
    last = prefixes.groupBy("conv_id").agg(F.max("opening").alias("opening"))
    smallest = last.join(
        prefixes.groupBy("opening").agg(F.min("conv_id").alias("first")).hint("merge"), "opening"
    ).select(F.col("first").alias("conv_id"), F.col("opening.depth").alias("depth"), F.col("conv_id").alias("member"))
    root = nodes.where("parent is null").select("node.conv_id", "node.depth")
    silent = conversations.join(last.hint("merge"), "conv_id", "left_anti").select(F.col("conv_id").alias("member"))
    members = smallest.unionByName(silent.crossJoin(F.broadcast(root)).select("conv_id", "depth", "member"))
    ordered = members.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "member")
    return ordered.mapInPandas(_digests, "conv_id long, depth long, ends_sha256 string")
