"""The prefix trie of conversations: which of them begin alike, and for how long.

A node of the trie is a sequence of first turns; its members are the conversations that
begin with it.  Every prefix is known by a 128-bit identity, the exclusive or of its
turns' hashes, each taken with the turn's place.  Conversations are grouped by blocks of
several turns first.  Where all that share the turns before a block share the block too,
the turns within it have the same members; only where blocks differ, or some end within
one, are the members of single turns counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pairscore.llm.tables import written
from pairscore.llm.turns import EMPTY_SHA256, joined_digests, numbered_turns
from pairscore.operators.skew import salted_left_join

#: Blocks of one conversation that a task adds up in one go.
CHUNK = 4096


def _root() -> F.Column:
    return F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))


def _blocks(numbered: DataFrame, block_turns: int) -> DataFrame:
    """``conv_id, before, path``: a row per block of turns, with the nodes on its way.

    ``before`` is the node where the block begins.  ``path`` has, for every turn,
    ``id, parent, depth, upto, bytes``: its node, the size of the text up to it and its own.
    """
    rows = numbered.select(
        "conv_id", F.floor(F.col("position") / block_turns).alias("block"), "position",
        F.xxhash64("position", "role", "text").alias("a"),
        F.xxhash64("text", "role", "position").alias("b"),
        F.octet_length("text").cast("long").alias("bytes"))
    so_far = Window.partitionBy("conv_id", "block").orderBy("position")
    blocks = (rows.withColumn("upto", F.sum("bytes").over(so_far))
              .withColumn("a", F.bit_xor("a").over(so_far)).withColumn("b", F.bit_xor("b").over(so_far))
              .groupBy("conv_id", "block")
              .agg(F.array_sort(F.collect_list(F.struct("position", "a", "b", "upto", "bytes"))).alias("turns"))
              .withColumn("chunk", F.floor(F.col("block") / CHUNK)).withColumn("all", F.element_at("turns", -1)))
    blocks = written(blocks, "turn-blocks")

    def summed(name: str, over=None):
        how = F.sum if name == "upto" else F.bit_xor
        value = how(f"all.{name}") if over is None else how(name).over(over)
        return F.coalesce(value, F.lit(0).cast("long"))

    def before(*keys: str, order: str):
        return Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)

    names = ("a", "b", "upto")
    # Long conversations are added up chunk by chunk; the first chunk has nothing before it.
    chunks = (blocks.groupBy("conv_id", "chunk").agg(*[summed(n).alias(n) for n in names])
              .select(F.col("conv_id").alias("_conv"), F.col("chunk").alias("_chunk"),
                      *[summed(n, before("conv_id", order="chunk")).alias(f"_{n}") for n in names])
              .where("_chunk > 0"))
    within = before("conv_id", "chunk", order="block")
    start = blocks.select("conv_id", "chunk", "turns", "block", *[F.col(f"all.{n}").alias(n) for n in names])
    start = start.select("conv_id", "chunk", "turns", *[summed(n, within).alias(n) for n in names]).join(
        chunks, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("chunk") == F.col("_chunk")), "left")

    def whole(name: str):
        more = F.coalesce(f"_{name}", F.lit(0).cast("long"))
        return (F.col(name) + more if name == "upto" else F.col(name).bitwiseXOR(more)).alias(name)

    start = start.select("conv_id", "turns", F.struct(whole("a"), whole("b")).alias("before"),
                         whole("upto").alias("from"))

    def node(turn):
        return F.struct(F.col("before.a").bitwiseXOR(turn["a"]).alias("a"),
                        F.col("before.b").bitwiseXOR(turn["b"]).alias("b"))

    return start.select("conv_id", "before", F.transform("turns", lambda t, i: F.struct(
        node(t).alias("id"), F.when(i == 0, F.col("before")).otherwise(node(F.get("turns", i - 1))).alias("parent"),
        (t["position"] + 1).alias("depth"), (F.col("from") + t["upto"]).alias("upto"),
        t["bytes"].alias("bytes"))).alias("path"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                block_turns: int = 4) -> DataFrame:
    """One row for every different sequence of first turns, and one for the root.

    A node is named by its smallest member and its depth: ``conv_id, depth``.  Further
    columns are ``parent_conv_id`` (null for the root); ``n_convs``, its members;
    ``n_children``; ``n_leaves``, the childless nodes below it, itself included;
    ``saved_bytes``, how much text need not be stored or read again because an earlier
    conversation has the same turns, summed over the node and all below it; and
    ``ends_sha256``, a digest of the ids of the conversations that end there, ascending
    and joined by commas.

    ``conversations`` has the ``conv_id`` of all conversations, if some have no turns;
    those end at the root.  Turns stand in the order of ``turn`` (null first), then role
    and text; null roles and texts are empty; repeated rows are repeated turns; turns
    without ``conv_id`` are left out; other columns are ignored; without conversations
    there are no nodes.
    """
    turns = turns.where("conv_id IS NOT NULL")
    blocks = written(_blocks(numbered_turns(turns), block_turns).withColumn(
        "last", F.element_at("path", -1)), "prefix-blocks")
    ids = turns if conversations is None else conversations.where("conv_id IS NOT NULL")
    ids = ids.select(F.col("conv_id").cast("long")).distinct()
    ended = blocks.groupBy("conv_id").agg(F.max(F.struct("last.depth", "last.upto", "last.id")).alias("end"))
    ends = written(ids.join(ended, "conv_id", "left").select(
        "conv_id", F.coalesce("end.id", _root()).alias("id"),
        F.coalesce("end.upto", F.lit(0).cast("long")).alias("size")), "conversation-ends")

    # Equal blocks after equal turns are one group; "alone" is one without others beside it.
    groups = written(blocks.groupBy(F.col("last.id").alias("group")).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("conv_id", "before", "path")).alias("first"))
        .select("group", "n", "first.*"), "block-groups")
    beside = groups.groupBy("before").agg((F.count(F.lit(1)) == 1).alias("alone"))
    groups = written(salted_left_join(groups, beside, "before", "conv_id"), "divided-blocks")

    facts = ["id", "parent", "depth", "upto", "bytes"]
    steps = groups.select("alone", "n", "conv_id", F.inline("path"))
    members = steps.where("NOT alone").groupBy(*facts).agg(
        F.sum("n").alias("n"), F.min("conv_id").alias("conv_id"))
    nodes = written(steps.where("alone").select(*facts, "n", "conv_id").unionByName(members), "nodes")

    # A conversation is new from the first node that it is the smallest member of; what
    # comes before is shared.  If nothing follows its last node, that is a leaf.
    children = written(nodes.groupBy("parent").agg(F.count(F.lit(1)).alias("n_children")), "children")
    own = nodes.join(children.select(F.col("parent").alias("id"), F.lit(0).alias("leaf")), "id", "left")
    own = own.groupBy("conv_id").agg(
        F.min(F.struct("depth", (F.col("upto") - F.col("bytes")).alias("shared"))).alias("new"),
        F.max(F.coalesce("leaf", F.lit(1))).alias("leaf"))
    shares = written(ends.join(own, "conv_id", "left").select(
        "conv_id", F.coalesce("new.shared", "size").alias("shared"),
        F.coalesce("leaf", F.lit(0)).alias("leaf")), "shared-text")

    # What members share after a block, and within it: all but the first of them share it whole.
    after = blocks.join(shares, "conv_id").groupBy(F.col("last.id").alias("group")).agg(
        F.sum(F.greatest(F.col("shared") - F.col("last.upto"), F.lit(0))).alias("later"),
        F.min("shared").alias("first_shared"), F.sum("leaf").alias("leaves"))
    start = F.col("upto") - F.col("bytes")
    sums = groups.join(after, "group").select(
        "alone", "n", "later", "first_shared", "leaves", F.element_at("path", -1)["upto"].alias("end"),
        F.inline("path")).select(
        "alone", "id", "leaves", (F.col("later") + (F.col("n") - 1) * (F.col("end") - start)
                                  + F.greatest(F.col("first_shared") - start, F.lit(0))).alias("saved"))
    sums = sums.where("alone").select("id", "leaves", "saved").unionByName(
        sums.where("NOT alone").groupBy("id").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")))

    root = shares.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n"),
                      F.sum("leaf").alias("leaves"), F.sum("shared").alias("saved")).where("n > 0").select(
        _root().alias("id"), F.lit(None).cast("long").alias("parent_conv_id"),
        F.lit(0).cast("long").alias("depth"), "n", "conv_id", F.greatest("leaves", F.lit(1)).alias("leaves"), "saved")
    tops = root.select("id", "conv_id").unionByName(nodes.select("id", "conv_id")).select(
        F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = salted_left_join(nodes, tops, "parent", "conv_id").join(sums, "id").select(*root.columns)
    digests = joined_digests(
        ends.select("id.a", "id.b", "conv_id", F.col("conv_id").cast("string").alias("name")),
        ["a", "b"], "conv_id", "name", ",").select(F.struct("a", "b").alias("id"), "sha256")
    return (root.unionByName(below).join(children.withColumnRenamed("parent", "id"), "id", "left")
            .join(digests, "id", "left").select(
        "conv_id", "depth", "parent_conv_id", F.col("n").alias("n_convs"),
        F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
        F.col("leaves").cast("long").alias("n_leaves"), F.col("saved").alias("saved_bytes"),
        F.coalesce("sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256")))
