"""The trie of conversation prefixes: which conversations begin alike, and how many words that lets one share.

A node is a distinct sequence of first turns. Texts are reduced to digests where they are read, and a count-min
sketch of all prefix digests screens them: a sketch never counts too few, so a prefix with an estimate of one
belongs to one conversation, and so does all that follows in it. Those tails become nodes on the spot. Only
prefixes that may be shared are shuffled and grouped exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickcast.llm.mixing import WORD

CHAIN_SCHEMA = "conv_id long, depth long, prefix binary, words long, is_end boolean"
CHAIN_FIELDS = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("prefix", pa.binary()), ("words", pa.int64()),
                          ("is_end", pa.bool_())])
DIGEST_BYTES = 16
EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()
#: Rows of a count-min sketch; slots per prefix, and the fewest and most slots of a row (one byte each).
SKETCH_ROWS = 3
SLOTS_PER_PREFIX = 8
SLOT_LIMITS = 1 << 16, 1 << 24
#: Slots that travel together when sketches are added up.
PART_SLOTS = 1 << 16
BATCH_ROWS = 20_000


def prefix_chain(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation and depth, from the empty prefix on, with the digest of that prefix.

    Each partition is read as a stream, so a conversation of any length needs no more memory than a turn.
    """
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "role"))
    digest = F.unhex(F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.substring(digest, 1, DIGEST_BYTES).alias("digest"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    if conversations is not None:
        rows = rows.union(conversations.selectExpr("cast(conv_id as long)", "cast(null as long)", "cast(null as binary)", "0L"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        last: tuple | None = None  # the latest prefix, kept back until it is known whether its conversation goes on
        for batch in batches:
            for conv_id, digest, words in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if last is None or last[0] != conv_id:
                    if last is not None:
                        out.append((*last, True))
                    last = conv_id, 0, b"", 0
                if digest is not None:
                    out.append((*last, False))
                    last = conv_id, last[1] + 1, hashlib.blake2b(last[2] + digest, digest_size=DIGEST_BYTES).digest(), words
            if len(out) >= BATCH_ROWS:
                yield _batch(out, CHAIN_FIELDS)
                out = []
        if last is not None:
            out.append((*last, True))
        yield _batch(out, CHAIN_FIELDS)

    order = ["conv_id", F.col("digest").isNotNull(), F.col("turn").asc_nulls_first(), "digest"]
    ordered = rows.where("conv_id is not null").repartition("conv_id").sortWithinPartitions(*order)
    return ordered.select("conv_id", "digest", "words").mapInArrow(chain, CHAIN_SCHEMA)


def _batch(rows: list[tuple], fields: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields)


def _slots(prefixes: pa.Array, slots: int) -> np.ndarray:
    """The slot of each prefix in each row of the sketch."""
    raw = b"".join(p.ljust(DIGEST_BYTES, b"\0") for p in prefixes.to_pylist())
    first, step = np.frombuffer(raw, np.uint64).reshape(-1, 2).T
    return np.stack([(first + np.uint64(i) * (step | np.uint64(1))) % np.uint64(slots) for i in range(SKETCH_ROWS)]).astype(np.int64)


def _add(counts: np.ndarray, more: np.ndarray) -> None:
    """Adds counts in place; two stands for two or more, as only one matters."""
    np.minimum(counts + more, 2, out=counts)


def count_min(chain: DataFrame, slots: int) -> np.ndarray:
    """The sketch of all prefixes, one byte per slot. Its size is bounded, whatever the number of prefixes."""
    fields = pa.schema([("part", pa.int32()), ("counts", pa.binary())])
    parts = SKETCH_ROWS * slots // PART_SLOTS

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((SKETCH_ROWS, slots), np.uint8)
        for batch in batches:
            for row, own in zip(counts, _slots(batch.column(0), slots)):
                slot, times = np.unique(own, return_counts=True)
                row[slot] = np.minimum(row[slot] + times, 2)
        yield from packed(dict(enumerate(counts.reshape(parts, PART_SLOTS))))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(*(c.to_pylist() for c in batch.columns)):
                _add(sums.setdefault(part, np.zeros(PART_SLOTS, np.uint8)), unpacked(counts))
        yield from packed(sums)

    def packed(sums: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for part, counts in sums.items():
            if counts.any():
                yield _batch([(part, zstandard.compress(counts.tobytes()))], fields)

    def unpacked(counts: bytes) -> np.ndarray:
        return np.frombuffer(zstandard.decompress(counts), np.uint8)

    kind = "part int, counts binary"
    found = chain.select("prefix").mapInArrow(sketch, kind).repartition("part").mapInArrow(merge, kind).collect()
    out = np.zeros((parts, PART_SLOTS), np.uint8)
    for part, counts in found:
        out[part] = unpacked(counts)
    return out.reshape(SKETCH_ROWS, slots)


def with_tails(chain: DataFrame, sketch: np.ndarray) -> DataFrame:
    """Adds `in_tail`: whether a shorter prefix of the conversation is already known to be its own alone.

    Needs each conversation's rows in one partition, by depth, as `prefix_chain` leaves them.
    """
    packed, slots = zstandard.compress(sketch.tobytes()), sketch.shape[1]

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(SKETCH_ROWS, slots)
        alone_in = None
        for batch in batches:
            estimate = np.min([row[own] for row, own in zip(counts, _slots(batch.column("prefix"), slots))], 0)
            in_tail = []
            for conv_id, alone in zip(batch.column("conv_id").to_pylist(), (estimate == 1).tolist()):
                in_tail.append(alone_in == conv_id)
                if alone:
                    alone_in = conv_id
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(in_tail, pa.bool_())], [*batch.schema.names, "in_tail"])

    return chain.mapInArrow(screen, CHAIN_SCHEMA + ", in_tail boolean")


def _end_digests(ends: DataFrame) -> DataFrame:
    """prefix and ends_sha256, the digest of the ids of all conversations that end there, read as a sorted stream."""
    fields = pa.schema([("prefix", pa.binary()), ("ends_sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix = state = None
        for batch in batches:
            done = []
            for own, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
                if own != prefix:
                    if state is not None:
                        done.append((prefix, state.hexdigest()))
                    prefix, state = own, hashlib.sha256(str(conv_id).encode())
                else:
                    state.update(f",{conv_id}".encode())
            yield _batch(done, fields)
        if state is not None:
            yield _batch([(prefix, state.hexdigest())], fields)

    ordered = ends.select("prefix", "conv_id").repartition("prefix").sortWithinPartitions("prefix", "conv_id")
    return ordered.mapInArrow(digest, "prefix binary, ends_sha256 string")


def _shared_nodes(rows: DataFrame) -> DataFrame:
    """Exact nodes of the prefixes that may be shared.

    Each node belongs to its smallest conversation, so a conversation owns its nodes from some depth on. Sums over
    a subtree are therefore running sums of what each member owns from the node's depth on, added up per prefix.
    """
    nodes = rows.groupBy("prefix").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.count("*").alias("n"),
                                       F.first("words").alias("words"), F.bool_and("is_end").alias("childless"))
    owned = nodes.select("conv_id", "depth", "childless", ((F.col("n") - 1) * F.col("words")).alias("saved"))
    from_deepest = Window.partitionBy("conv_id").orderBy(F.col("depth").desc())
    so_far = from_deepest.rowsBetween(Window.unboundedPreceding, 0)
    own = F.col("childless").isNotNull()
    has_tail = F.lag("depth").over(from_deepest).isNull() & ~F.col("is_end")  # its further nodes are known already
    placed = (rows.select("conv_id", "depth", "prefix", "is_end").join(owned, ["conv_id", "depth"], "left")
              .withColumns({"own": own, "leaf": (own & (F.col("childless") | has_tail)).cast("long"), "parent": F.lead("prefix").over(from_deepest),
                            "child": (F.lag(own, 1, False).over(from_deepest) | has_tail).cast("long")})
              .withColumns({"leaves": F.sum("leaf").over(so_far), "saved": F.sum(F.coalesce("saved", F.lit(0))).over(so_far)}))
    found = placed.groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.max(F.when(F.col("own"), F.col("parent"))).alias("parent"),
        F.count("*").alias("n_convs"), F.sum("child").alias("n_children"), F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    owners = nodes.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (found.join(owners, "parent", "left").join(_end_digests(rows.where("is_end")), "prefix", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256")))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of all conversations, from (conv_id, turn, role, text) rows.

    A node is named by its smallest conversation and its depth. It has the name of its parent (null for the root,
    the empty prefix), the numbers of its members and children, the childless nodes in its subtree, the words that
    need not be stored again because members share them (over its subtree), and a digest of the members that end
    there. A null role or text counts as empty. Rows come by turn, null first; rows of one turn come in the order
    of their digests. Rows without conv_id are left out. `conversations` names those that count even without rows.
    An empty table has no nodes; other columns are ignored.
    """
    chain = prefix_chain(turns, conversations).checkpoint()
    fewest, most = SLOT_LIMITS
    slots = min(most, max(fewest, 1 << (SLOTS_PER_PREFIX * chain.count()).bit_length()))
    screened = with_tails(chain, count_min(chain, slots))
    tails = screened.where("in_tail").select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), F.lit(1).cast("long").alias("n_convs"),
        (~F.col("is_end")).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
        F.when(F.col("is_end"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(F.lit(EMPTY_SHA256)).alias("ends_sha256"))
    return _shared_nodes(screened.where("not in_tail")).union(tails)
