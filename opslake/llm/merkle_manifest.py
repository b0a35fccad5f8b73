"""A manifest of a document table as a Merkle tree, with a proof for every document.

The documents of a language form a tree in the order of their ids, and the roots
of these trees form one more tree.  A document's place among the leaves is the
number of smaller ids in its language.  It is read from bitmaps of the ids and a
directory of their counts, so no document is ever sorted.  Places fill arrays of
a fixed number of slots; each array reduces several levels of the tree at once.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opslake.llm.frames import staged
from opslake.operators.ranking import with_position

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
# Ids per bitmap word and words per directory entry, as powers of two.
WORD_BITS, DIRECTORY_BITS = 6, 10
# Levels that one array of slots reduces.
SLOT_BITS = 12
# A proof holds one entry per level: a side and the sibling's digest, or nothing where there is no sibling.
LEFT, RIGHT = b"<", b">"

_NODE = "tree string, place bigint, total bigint, doc_id bigint, digest binary"


def leaf_digest() -> Column:
    """Hexadecimal SHA-256 of a document's fields, each with its length in bytes."""
    def part(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value))

    return F.sha2(F.concat(*map(part, FIELDS)), 256)


def _tree() -> Column:
    """Name of a language's tree; names sort like languages, rows without one first."""
    return F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))


def _leaves(docs: DataFrame) -> DataFrame:
    return docs.select(_tree().alias("tree"), F.col("doc_id").cast("bigint"), leaf_digest().alias("leaf"))


def _starts(counts: DataFrame) -> DataFrame:
    """tree, key, ``start`` (the sum of n over the tree's smaller keys) and ``total`` for rows of tree, key and n.

    Sums go up a directory in which every entry covers at most 1024 keys below
    it, and back down, so no task sums up a whole tree.
    """
    n = F.col("n")
    if counts.where("key not between -1 and 0").isEmpty():
        tree = Window.partitionBy("tree")
        return counts.select("tree", "key", (F.sum("n").over(tree.orderBy("key")) - n).alias("start"), F.sum("n").over(tree).alias("total"))
    entry = F.shiftright("key", DIRECTORY_BITS).alias("entry")
    entries = staged(counts.groupBy("tree", entry.alias("key")).agg(F.sum("n").alias("n")), "id-directory")
    above = _starts(entries).select("tree", F.col("key").alias("entry"), F.col("start").alias("above"), "total")
    inner = Window.partitionBy("tree", "entry").orderBy("key")
    before = counts.select("tree", "key", entry, "n").withColumn("before", F.sum("n").over(inner) - n)
    return before.join(above, ["tree", "entry"]).select("tree", "key", (F.col("above") + F.col("before")).alias("start"), "total")


def _placed(leaves: DataFrame) -> DataFrame:
    """The leaves as tree nodes, each with its place from 0 and the number of leaves in its tree."""
    key = F.shiftright("doc_id", WORD_BITS).alias("key")
    bit = F.expr(f"shiftleft(1L, CAST(doc_id & {2**WORD_BITS - 1} AS INT))")
    words = staged(leaves.groupBy("tree", key).agg(F.bit_or(bit).alias("ids")), "id-bitmaps")
    starts = _starts(words.select("tree", "key", F.bit_count("ids").cast("bigint").alias("n")))
    ranked = staged(words.join(starts, ["tree", "key"]), "ranked-bitmaps")
    smaller = F.bit_count(F.expr(f"ids & ~shiftleft(-1L, CAST(doc_id & {2**WORD_BITS - 1} AS INT))"))
    return leaves.withColumn("key", key).join(ranked, ["tree", "key"]).select(
        "tree", (F.col("start") + smaller).alias("place"), "total", "doc_id", F.unhex("leaf").alias("digest"))


def _reduce_slots(nodes: pa.Table, slot_bits: int) -> pa.Table:
    """Fill one array of slots and reduce its levels; adds each node's proof so far and the digest on top."""
    rows = nodes.select(["tree", "place", "total", "doc_id", "digest"]).to_pydict()
    first = rows["place"][0] >> slot_bits << slot_bits
    total = rows["total"][0]
    slots: list = [None] * min(1 << slot_bits, total - first)
    ids = slots.copy()
    for place, doc_id, digest in zip(rows["place"], rows["doc_id"], rows["digest"]):
        slots[place - first], ids[place - first] = digest, doc_id
    proofs: list[list[bytes]] = [[] for _ in slots]
    level = slots
    for height in range(min(slot_bits, (total - 1).bit_length())):
        for at, proof in enumerate(proofs):
            own = at >> height
            sibling = own ^ 1
            proof.append((LEFT if own & 1 else RIGHT) + level[sibling] if sibling < len(level) else b"")
        level = [sha256(b"".join(d.hex().encode() for d in level[k:k + 2])).digest() for k in range(0, len(level), 2)]
    size = len(slots)
    columns = [[rows["tree"][0]] * size, range(first, first + size), [total] * size, ids, slots, proofs, level * size]
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, _REDUCED.types)], schema=_REDUCED)


_REDUCED = pa.schema({"tree": pa.string(), "place": pa.int64(), "total": pa.int64(), "doc_id": pa.int64(), "digest": pa.binary(),
                      "proof": pa.list_(pa.binary()), "top": pa.binary()})


def _climb(nodes: DataFrame, slot_bits: int) -> DataFrame:
    """Every node with its whole proof and the digest on top of its tree."""
    array = F.shiftright("place", slot_bits)
    reduced = staged(nodes.groupBy("tree", array.alias("array")).applyInArrow(
        lambda nodes: _reduce_slots(nodes, slot_bits), f"{_NODE}, proof array<binary>, top binary"), "tree-levels")
    if reduced.where(array > 0).isEmpty():
        return reduced
    tops = reduced.where(F.col("place") % (1 << slot_bits) == 0).select(
        "tree", array.alias("place"), F.ceil(F.col("total") / (1 << slot_bits)).alias("total"), "doc_id", F.col("top").alias("digest"))
    above = _climb(tops, slot_bits).select("tree", F.col("place").alias("array"), F.col("proof").alias("above"), F.col("top").alias("root"))
    return reduced.withColumn("array", array).join(above, ["tree", "array"]).select(
        "tree", "place", "total", "doc_id", "digest", F.concat("proof", "above").alias("proof"), F.col("root").alias("top"))


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def build_manifest(docs: DataFrame, slot_bits: int = SLOT_BITS) -> DataFrame:
    """tree, doc_id, leaf, subroot, root and ``proof`` for every id of every language.

    Every two consecutive nodes become the digest of their digests; a node left
    over becomes the digest of its own.  An empty table has an empty manifest.
    Rows without an id are left out.  Rows that share id and language count as
    one document: the one with the smallest digest.
    """
    given = _leaves(docs.where("doc_id is not null"))
    leaves = staged(given.groupBy("tree", "doc_id").agg(F.min("leaf").alias("leaf")), "leaves")
    trees = staged(_climb(_placed(leaves), slot_bits), "language-trees")
    tops = trees.where("place = 0").select("tree", "top")
    ordered = with_position(tops, [F.col("tree")], "position")
    total = tops.count()
    joint = _climb(ordered.select(F.lit("").alias("tree"), (F.col("position") - 1).alias("place"), F.lit(total).cast("bigint").alias("total"),
                                  F.col("position").alias("doc_id"), F.col("top").alias("digest")), slot_bits)
    roots = ordered.join(joint.select(F.col("doc_id").alias("position"), F.col("proof").alias("above"), F.col("top").alias("root")), "position")
    return trees.join(roots.select("tree", "above", "root"), "tree").select(
        "tree", "doc_id", _hex(F.col("digest")).alias("leaf"), _hex(F.col("top")).alias("subroot"), _hex(F.col("root")).alias("root"),
        F.concat("proof", "above").alias("proof"))


def verify_documents(docs: DataFrame, manifest: DataFrame) -> DataFrame:
    """Check documents against a manifest, using nothing but each one's own proof.

    Returns doc_id, the manifest's leaf, subroot and root, a checksum of the
    proof's digests, ``folded_root`` (what the document as given and its proof
    lead to) and ``verified``.  A document that the manifest doesn't hold in its
    language, and one without an id, has no proof and isn't verified.
    """
    given = _leaves(docs).withColumnRenamed("leaf", "given")
    sibling = lambda entry: _hex(F.substring(entry, 2, 32))

    def up(digest: Column, entry: Column) -> Column:
        side = F.substring(entry, 1, 1)
        return F.sha2(F.when(side == F.lit(LEFT), F.concat(sibling(entry), digest)).otherwise(F.concat(digest, sibling(entry))), 256)

    checked = given.join(staged(manifest, "manifest"), ["tree", "doc_id"], "left")
    return checked.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(F.transform("proof", sibling), ""), 256).alias("proof_sha256"),
        F.aggregate("proof", F.col("given"), up).alias("folded_root")).withColumn(
        "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
