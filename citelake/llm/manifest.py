"""Merkle manifests: a single SHA-256 root hash for a dataset, with a short inclusion proof for each row.

Each partition's rows, ordered by id, are the leaves of a tree, and the partitions' subroots are the leaves
of a top-level tree. A parent hashes the hex digests of its children and caches the hash midstate before
each child's slot. Recomputing the root for a different leaf resumes from that midstate at every level,
hashing only the replacement and its right siblings.

Trees are split into blocks with a bounded number of nodes, whose roots are the nodes of the next tier. A task
holds one block and its few ancestors. Hash states can't be serialized, so each task computes the midstates
for its block and ancestors once and reuses them for every row in the block.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    expr,
    isnull,
    lit,
    octet_length,
    sha2,
    substr,
    when,
)

from citelake import files, scratch
from citelake.llm.rows import growing, deduplicate_by_key
from citelake.operators.relational import union_all, with_rank
from citelake.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A proof has one step per level: the node's left and right sibling digests, each side concatenated into a string.
_PROOF_SCHEMA = "array<struct<before: string, after: string>>"
_PROOF_ARROW_TYPE = pa.list_(pa.struct({"before": pa.string(), "after": pa.string()}))
_HEADER_SCHEMA = "root string, key string, columns array<string>, partition_by string, arity int, block_nodes int"


@dataclass(frozen=True)
class Layout:
    """The tree shape and the columns hashed after the integer ``key``. ``block_nodes`` only affects task size."""

    key: str = "doc_id"
    columns: Sequence[str] = ("source", "lang", "n_chars", "text")
    partition_by: str = "lang"
    arity: int = 2
    block_nodes: int = 4096

    def __post_init__(self):
        if (
            not 2 <= self.arity <= self.block_nodes
            or self.partition_by not in self.columns
        ):
            raise ValueError(
                "the arity must be from 2 to block_nodes, and the leaves must cover partition_by"
            )

    @property
    def block_size(self) -> int:
        return self.arity ** self.levels(self.block_nodes)

    def levels(self, num_nodes: int) -> int:
        """Return the number of parent levels in each block of a tier with ``num_nodes`` nodes."""
        return next(
            levels
            for levels in range(64)
            if self.arity**levels >= min(num_nodes, self.block_nodes)
        )

    def leaf(self) -> Column:
        """Return a row's digest. Values are encoded as ``<bytes>:<value>``, or ``-`` if null, to avoid ambiguity."""
        values = [col(name).cast("string") for name in (self.key, *self.columns)]
        fields = (
            coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
            for value in values
        )
        return sha2(concat(*fields), 256)


@dataclass(frozen=True)
class Manifest:
    """The ``root`` hash, each row's leaf digest, and the proof linking each block of leaves to the root.

    Nulls are hashed distinctly from empty strings, and the null partition sorts first. Text of any length is
    hashed in full. Rows are deduplicated by id (see ``rows.deduplicate_by_key``), rows with a null id
    are dropped, and other columns are ignored. For a single row, the root is that row's digest; for empty
    input, the root is None and there are no proofs.
    """

    layout: Layout
    root: str | None
    leaves: DataFrame
    blocks: DataFrame

    @classmethod
    def build(cls, rows: DataFrame, layout: Layout = Layout()) -> "Manifest":
        """Build a manifest, hashing rows map-side so that only ids and digests are shuffled."""
        # This key preserves partition sort order and is never null, so the null partition survives joins.
        tree_key = coalesce(
            concat(lit("="), col(layout.partition_by).cast("string")), lit("")
        )
        hashed = deduplicate_by_key(rows, layout.key, *layout.columns).select(
            layout.key, tree_key, layout.leaf()
        )
        hashed = scratch.stage(hashed.toDF("id", "tree", "digest"), "digests")
        lower_tiers = _build_tiers(hashed, "id", layout)
        upper_tiers = _build_tiers(
            lower_tiers[-1].select(
                col("tree").alias("id"), lit("").alias("tree"), "digest"
            ),
            "id",
            layout,
        )

        root_proof = upper_tiers[-1].withColumn("proof", array().cast(_PROOF_SCHEMA))
        subroots = _build_proofs(upper_tiers[:-1], root_proof, layout).select(
            col("id").alias("tree"), "digest", "proof"
        )
        subroots = scratch.stage(
            subroots.withColumn("index", lit(0).cast("long")), "subroots"
        )
        blocks = _build_proofs(lower_tiers[1:-1], subroots, layout).select(
            "tree", "index", "proof"
        )
        blocks = blocks.join(
            subroots.select("tree", col("digest").alias("subroot")), "tree"
        )
        root_row = upper_tiers[-1].first()
        return cls(
            layout,
            root_row and root_row["digest"],
            lower_tiers[0],
            scratch.stage(blocks, "blocks"),
        )

    def save(self, folder: str) -> None:
        """Write the manifest to a new folder. The header is written last, so a partial write can't be loaded."""
        header = self.leaves.sparkSession.createDataFrame(
            [{"root": self.root, **asdict(self.layout)}], _HEADER_SCHEMA
        )
        for name, table in {
            "leaves": self.leaves,
            "blocks": self.blocks,
            "header": header,
        }.items():
            table.write.parquet(files.join(folder, name))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Manifest":
        header, *tables = (
            spark.read.parquet(files.join(folder, name))
            for name in ("header", "leaves", "blocks")
        )
        root, *layout_fields = header.first()
        return cls(Layout(*layout_fields), root, *tables)

    def subroots(self) -> DataFrame:
        """Return each ``partition`` as a string with its ``subroot``, for finding where two manifests differ."""
        partition = when(col("tree") != "", substr("tree", lit(2)))
        return self.blocks.filter("index = 0").select(
            partition.alias("partition"), "subroot"
        )

    def proofs(self) -> DataFrame:
        """Return each row's ``leaf``, ``subroot``, ``root`` and ``proof``.

        Proofs can be verified without the manifest using :func:`compute_root_from_proof`.
        """
        leaves = self.leaves.withColumn("presented", lit(None).cast("string"))
        return self._folded(leaves).drop("folded_root")

    def audit(self, rows: DataFrame) -> DataFrame:
        """Verify a copy of the dataset, returning :meth:`proofs` plus the ``folded_root`` recomputed from each row.

        A row is ``verified`` if its recomputed root matches the manifest's. The ``status`` is ``intact``, ``altered``,
        ``missing`` (not in the copy) or ``unlisted`` (not in the manifest); the last two have a null ``folded_root``.
        """
        key = self.layout.key
        actual_digests = (
            deduplicate_by_key(rows, key, *self.layout.columns)
            .select(key, self.layout.leaf())
            .toDF("id", "presented")
        )
        recomputed = self._folded(
            self.leaves.join(growing(actual_digests), "id", "left")
        )
        unlisted = (
            actual_digests.select("id")
            .join(growing(self.leaves), "id", "left_anti")
            .toDF(key)
        )
        verified = coalesce(col("folded_root") == col("root"), lit(False))
        status = (
            when(isnull("leaf"), "unlisted")
            .when(isnull("folded_root"), "missing")
            .when(verified, "intact")
            .otherwise("altered")
        )
        return union_all([recomputed, unlisted]).withColumns(
            {"verified": verified, "status": status}
        )

    def _folded(self, leaves: DataFrame) -> DataFrame:
        layout = self.layout

        def recompute_roots(nodes: pa.Table, block_root: pa.Table) -> pa.Table:
            subtree = _MerkleSubtree(nodes, layout, block_root["proof"][0].as_py())
            actual_digests = enumerate(subtree.nodes["presented"].to_pylist())
            columns = {
                "id": subtree.nodes["id"],
                "leaf": subtree.nodes["digest"],
                "subroot": pa.repeat(block_root["subroot"][0], len(nodes)),
                "proof": subtree.proofs(),
                "folded_root": pa.array(
                    [
                        leaf and subtree.fold(index, leaf)
                        for index, leaf in actual_digests
                    ],
                    pa.string(),
                ),
            }
            return pa.table(columns)

        schema = f"id long, leaf string, subroot string, proof {_PROOF_SCHEMA}, folded_root string"
        recomputed = (
            _group_by_block(leaves, layout)
            .cogroup(self.blocks.groupBy("tree", "index"))
            .applyInArrow(recompute_roots, schema)
        )
        root = lit(self.root).cast("string").alias("root")
        return recomputed.select(
            col("id").alias(layout.key), "leaf", "subroot", root, "proof", "folded_root"
        )


def compute_root_from_proof(
    leaf: Column | str = "leaf", proof: Column | str = "proof"
) -> Column:
    """Compute the root from a leaf and its proof, to verify against a published root without the manifest."""
    return aggregate(
        proof,
        leaf,
        lambda digest, step: sha2(concat(step["before"], digest, step["after"]), 256),
    )


class ParentNode:
    """An internal node that caches the hash midstate before each child's slot."""

    def __init__(self, children: Sequence[str]):
        state, self._midstates = hashlib.sha256(), []
        for child in children:
            self._midstates.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()
        self.siblings = [
            ("".join(children[:slot]), "".join(children[slot + 1 :]))
            for slot in range(len(children))
        ]

    def fold(self, slot: int, replacement: str) -> str:
        """Return this node's digest with the child at ``slot`` replaced, without rehashing earlier children."""
        state = self._midstates[slot].copy()
        state.update((replacement + self.siblings[slot][1]).encode())
        return state.hexdigest()


class _MerkleSubtree:
    """The subtree over a block of ``nodes``, rooted at ``top``, plus the ancestors rebuilt from the proof of ``top``."""

    def __init__(self, nodes: pa.Table, layout: Layout, top_proof: Sequence[dict] = ()):
        self.nodes = nodes.sort_by("index")
        self._arity = layout.arity
        self._levels, self._ancestors = [], []
        digests = self.nodes["digest"].to_pylist()
        for _ in range(layout.levels(nodes["size"][0].as_py())):
            sibling_groups = (
                digests[start : start + layout.arity]
                for start in range(0, len(digests), layout.arity)
            )
            self._levels.append(list(map(ParentNode, sibling_groups)))
            digests = [parent.digest for parent in self._levels[-1]]
        self.top = digest = digests[0]
        for step in top_proof:
            ancestor = ParentNode([step["before"], digest, step["after"]])
            self._ancestors.append((ancestor, 1))
            digest = ancestor.digest

    def proofs(self) -> pa.Array:
        paths = map(self._path, range(len(self.nodes)))
        return pa.array(
            [[parent.siblings[slot] for parent, slot in path] for path in paths],
            _PROOF_ARROW_TYPE,
        )

    def fold(self, index: int, digest: str) -> str:
        for parent, slot in self._path(index):
            digest = parent.fold(slot, digest)
        return digest

    def _path(self, index: int) -> Iterator[tuple[ParentNode, int]]:
        for parents in self._levels:
            index, slot = divmod(index, self._arity)
            yield parents[index], slot
        yield from self._ancestors


def _build_tiers(leaves: DataFrame, order_by: str, layout: Layout) -> list[DataFrame]:
    """Build the tiers of all trees bottom-up, from the leaves to the roots.

    Each node has a ``tree``, an ``index`` among that tree's ``size`` nodes in the tier, and a ``digest``.
    """

    def compute_block_root(nodes: pa.Table) -> pa.Table:
        first_node = nodes.slice(0, 1).select(["tree", "index", "size"])
        return first_node.append_column(
            "digest", pa.array([_MerkleSubtree(nodes, layout).top])
        )

    ranked = with_rank(leaves, ["tree"], [order_by])
    indexed = ranked.select(
        *leaves.columns,
        (col("rank") - 1).alias("index"),
        col("group_size").alias("size"),
    )
    tiers = [scratch.stage(indexed, "leaves")]
    block_size = layout.block_size
    while True:
        block_roots = _group_by_block(tiers[-1], layout).applyInArrow(
            compute_block_root, "tree string, index long, size long, digest string"
        )
        block_roots = block_roots.selectExpr(
            "tree",
            f"index DIV {block_size} AS index",
            f"(size - 1) DIV {block_size} + 1 AS size",
            "digest",
        )
        staged = scratch.StagedTable(block_roots, "tier", widest=F.max("size"))
        tiers.append(staged.read(leaves.sparkSession))
        if (staged.totals["widest"] or 1) == 1:
            return tiers


def _build_proofs(
    tiers: Sequence[DataFrame], proofs: DataFrame, layout: Layout
) -> DataFrame:
    """Return the lowest tier's nodes with their ``proof``, given the ``proofs`` of the nodes above the highest tier."""

    def build_block_proofs(nodes: pa.Table, block_root: pa.Table) -> pa.Table:
        subtree = _MerkleSubtree(nodes, layout, block_root["proof"][0].as_py())
        return subtree.nodes.drop_columns("block").append_column(
            "proof", subtree.proofs()
        )

    for tier in reversed(tiers):
        blocks = _group_by_block(tier, layout).cogroup(proofs.groupBy("tree", "index"))
        proofs = blocks.applyInArrow(
            build_block_proofs, f"{tier.schema.toDDL()}, proof {_PROOF_SCHEMA}"
        )
    return proofs


def _group_by_block(nodes: DataFrame, layout: Layout) -> GroupedData:
    return nodes.withColumn("block", expr(f"index DIV {layout.block_size}")).groupBy(
        "tree", "block"
    )
