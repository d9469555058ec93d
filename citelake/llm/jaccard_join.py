"""Exact Jaccard similarity self-join on document word shingles, partitioned into size bands and tiles.

Similar sets have similar sizes, so each size band is joined independently, in tiles that pair two
bounded blocks of sets. Each tile is first pruned with a bitmap filter: the differing bits of two hashed
bitmaps give an upper bound on overlap (Sandes et al., 2020). Only the remaining sets are fetched and
intersected as sorted arrays.

Tiling a whole band would be quadratic. Instead, each set is hashed to buckets such that similar sets
share at least one, and is assigned to the *cohort* identified by its largest bucket. Cohorts are split
into blocks, and a set is sent to a tile only if it shares a bucket with the cohort on the other side.
This pruning produces no false negatives.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from citelake import scratch
from citelake.llm.batches import slices
from citelake.llm.rows import growing, deduplicate_by_key, text_or_empty
from citelake.llm.shingle_sets import SizeBands, Tile, bitmap, shingle_sets
from citelake.llm.skew import SALT_COL, salt_hot_keys
from citelake.operators.components import STAR_SCHEMA, connected_components
from citelake.operators.relational import first_per_group, union_all

# Fixed per-set overhead, in shingles, so that a block is bounded in set count as well as in bytes.
_SET_OVERHEAD = 512
_MAX_THRESHOLD_DENOMINATOR = 1_000_000

_TILE_KEYS = ["left_block", "right_block"]
# ``resident`` is true in a set's own size band, and false when the set probes the band below.
_BUCKET_MEMBER_COLUMNS = ["node", "resident"]


class JaccardJoin:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Only A-Z are lowercased, and shingles are compared by 64-bit hash. Text is never truncated, and a text
    shorter than one shingle yields a single shingle. Null, empty and blank texts have no shingles and
    match nothing, not even each other. The threshold is inclusive. Rows are deduplicated by id, rows with
    a null id are dropped, other columns are ignored, and empty input produces an empty result.
    ``block_shingles`` affects only task size, not the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        block_shingles: int = 1 << 20,
    ):
        self._threshold = Fraction(threshold).limit_denominator(
            _MAX_THRESHOLD_DENOMINATOR
        )
        if shingle_words < 1 or not 0 < self._threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )
        self._spark = docs.sparkSession
        self._block_shingles = block_shingles
        texts = deduplicate_by_key(docs, "doc_id", text_or_empty().alias("text"))
        with scratch.releasing_shuffles(self._spark):
            self._sketches = scratch.stage(
                _compute_sketches(texts, shingle_words, SizeBands(self._threshold)),
                "sketches",
            )
            distinct_sets = first_per_group(
                self._sketches.filter("n_shingles > 0"), ["digest"], ["doc_id"]
            )
            self._distinct = scratch.stage(
                distinct_sets.withColumnRenamed("doc_id", "node"), "distinct-sets"
            )
            self._shared = scratch.stage(
                _find_candidate_buckets(self._distinct), "shared-buckets"
            )
            self._entrants = scratch.stage(
                _assign_cohorts(self._shared, self._distinct), "entrants"
            )
            candidate_texts = texts.join(
                growing(self._entrants.select(col("node").alias("doc_id"))),
                "doc_id",
                "left_semi",
            )
            self._sets = scratch.stage(
                _compute_shingle_sets(candidate_texts, shingle_words), "shingle-sets"
            )

    def membership(self) -> DataFrame:
        """Return each document's ``n_shingles`` and ``representative``, the smallest id with the same non-empty set."""
        return self._per_document(
            self._distinct.select("digest", "node"),
            representative=coalesce("node", "doc_id"),
        )

    def pairs(self) -> DataFrame:
        """Return each matching pair of representatives once (``left_id`` < ``right_id``) with its exact ``jaccard``."""
        schema = "left_id long, right_id long, n_common long, n_either long"
        matches = self._compare(
            self._screened(self._all_tiles(self._entrants)), Tile.pairs, schema
        )
        return matches.withColumn("jaccard", col("n_common") / col("n_either"))

    def link_counts(self) -> DataFrame:
        """Return each document's match count, ``n_links``. Exact duplicates are counted without enumerating pairs."""
        duplicate_counts = self._sketches.filter("n_shingles > 0").groupBy("digest")
        duplicate_counts = scratch.stage(
            duplicate_counts.agg(
                F.min("doc_id").alias("node"), count("*").alias("copies")
            ),
            "copies",
        )
        edges = self.pairs().selectExpr(
            "stack(2, left_id, right_id, right_id, left_id) AS (linked, node)"
        )
        neighbour_counts = (
            edges.join(duplicate_counts, "node")
            .groupBy(col("linked").alias("node"))
            .agg(F.sum("copies").alias("others"))
        )
        counts = duplicate_counts.join(neighbour_counts, "node", "left").fillna(
            {"others": 0}
        )
        return self._per_document(
            counts, n_links=coalesce(col("copies") - 1 + col("others"), lit(0))
        )

    def components(self) -> DataFrame:
        """Return each document's ``n_shingles`` and ``component_id``, the smallest id in its connected component.

        Sets already known to be connected aren't compared, so the cost of a large near-duplicate cluster
        is roughly linear in its size rather than quadratic.
        """
        with scratch.releasing_shuffles(self._spark):
            candidates, known_edges = self._settle_crowds()
            edges = self._compare(
                self._screened(self._all_tiles(candidates)),
                Tile.spanning_links,
                STAR_SCHEMA,
            )
            roots = connected_components(union_all([edges, *known_edges]))
        set_roots = self._distinct.select("digest", "node").join(
            growing(roots), "node", "left"
        )
        return self._per_document(
            set_roots, component_id=coalesce("root", "node", "doc_id")
        )

    def _settle_crowds(self) -> tuple[DataFrame, list[DataFrame]]:
        """Pre-cluster large cohorts by comparing only adjacent blocks; return updated cohorts and the edges found.

        Each component larger than one block becomes a ``settled`` cohort, which can skip its self-join.
        """
        large_cohorts = self._in_large_groups(self._entrants, "cohort")
        if large_cohorts is None:
            return self._entrants, []
        block, prev_block, next_block = (
            pmod(_node_block() + offset, "blocks") for offset in (0, -1, 1)
        )
        with_adjacent = large_cohorts.withColumn(
            "facing", explode(array_distinct(array(prev_block, next_block)))
        )
        tiles = _assign_tiles(
            with_adjacent, xxhash64("cohort", block), xxhash64("cohort", "facing")
        )
        star_edges = connected_components(
            self._compare(tiles, Tile.spanning_links, STAR_SCHEMA)
        )

        with_roots = self._entrants.join(growing(star_edges), "node", "left")
        with_roots = scratch.stage(
            with_roots.withColumn("class", xxhash64(coalesce("root", "node"), "band")),
            "classes",
        )
        large_components = self._in_large_groups(with_roots, "class")
        if large_components is None:
            return self._entrants, [star_edges]
        large_components = large_components.withColumns(
            {"cohort": col("class"), "settled": lit(True)}
        )
        remaining = self._entrants.join(
            growing(large_components), _BUCKET_MEMBER_COLUMNS, "left_anti"
        )
        return scratch.stage(
            remaining.unionByName(large_components.select(*remaining.columns)),
            "entrants",
        ), [star_edges]

    def _in_large_groups(self, candidates: DataFrame, key: str) -> DataFrame | None:
        """Return the candidates in groups that span multiple ``blocks``, or None if there are no such groups."""
        large_groups = self._block_counts(candidates, key).filter("blocks > 1")
        staged = scratch.StagedTable(large_groups, "large-groups", rows=count("*"))
        return (
            _skew_join(candidates, staged.read(self._spark), key)
            if staged.totals["rows"]
            else None
        )

    def _all_tiles(self, candidates: DataFrame) -> DataFrame:
        """Assign tiles so that any two sets sharing a bucket share a tile, unless both are in one settled cohort."""
        members = scratch.stage(
            self._shared.select("bucket", *_BUCKET_MEMBER_COLUMNS).join(
                growing(candidates), _BUCKET_MEMBER_COLUMNS
            ),
            "members",
        )
        bucket_cohorts = members.select(
            "bucket", col("cohort").alias("other")
        ).distinct()
        pair_members = _skew_join(members, bucket_cohorts, "bucket").filter(
            "other != cohort OR NOT settled"
        )
        pair_members = scratch.stage(
            pair_members.select(
                *_BUCKET_MEMBER_COLUMNS, "n_shingles", "cohort", "other"
            ).distinct(),
            "meetings",
        )
        block_counts = self._block_counts(pair_members, "cohort", "other")
        grid_sizes = block_counts.join(
            growing(block_counts.toDF("other", "cohort", "other_blocks")),
            ["cohort", "other"],
        )
        other_block = explode(sequence(lit(0), col("other_blocks") - 1))
        replicated = _skew_join(pair_members, grid_sizes, "cohort", "other").withColumn(
            "facing", other_block
        )
        return _assign_tiles(
            replicated, xxhash64("cohort", _node_block()), xxhash64("other", "facing")
        )

    def _block_counts(self, candidates: DataFrame, *keys: str) -> DataFrame:
        num_blocks = ceil(
            F.sum(col("n_shingles") + _SET_OVERHEAD) / self._block_shingles
        )
        return candidates.groupBy(*keys).agg(
            least(num_blocks, count("*")).alias("blocks")
        )

    def _screened(self, tiles: DataFrame) -> DataFrame:
        """Prune each tile with the bitmap filter to avoid shuffling the shingles of sets that can't match."""
        threshold = self._threshold
        columns = tiles.columns

        def prune_tile(members: pa.Table) -> pa.Table:
            return members.select(columns).filter(Tile(members, threshold).undecided())

        return _group_by_tile(tiles, self._sets.drop("shingles")).applyInArrow(
            prune_tile, tiles.schema.toNullable()
        )

    def _compare(
        self, tiles: DataFrame, compare_fn: Callable, schema: str
    ) -> DataFrame:
        threshold = self._threshold
        column_names = schema.split()[::2]

        def compare_tile(members: pa.Table) -> pa.Table:
            return pa.table(list(compare_fn(Tile(members, threshold))), column_names)

        return _group_by_tile(tiles, self._sets).applyInArrow(compare_tile, schema)

    def _per_document(self, set_results: DataFrame, **columns: Column) -> DataFrame:
        documents = _skew_join(
            self._sketches.select("doc_id", "n_shingles", "digest"),
            set_results,
            "digest",
            how="left",
        )
        return documents.withColumns(columns).select("doc_id", "n_shingles", *columns)


def _compute_sketches(
    texts: DataFrame, shingle_words: int, bands: SizeBands
) -> DataFrame:
    """Compute each set's size, digest and size band, and its bucket keys for that band and the one below."""

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = list(shingle_sets(batch["text"], shingle_words))
            band_ids = [bands.band_of(len(shingles)) for shingles in sets]
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": list(map(len, sets)),
                "digest": list(map(xxhash.xxh3_128_digest, sets)),
                "band": band_ids,
                "own_keys": pa.array(
                    list(map(bands.keys, sets, band_ids)), pa.list_(pa.int64())
                ),
                "lower_keys": pa.array(
                    list(map(bands.keys, sets, (band - 1 for band in band_ids))),
                    pa.list_(pa.int64()),
                ),
            }
            yield pa.record_batch(columns)

    schema = "doc_id long, n_shingles long, digest binary, band long, own_keys array<long>, lower_keys array<long>"
    return texts.mapInArrow(sketch_partition, schema)


def _compute_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each set's bitmap and sorted shingles. These are larger than the text, so pass only candidates."""

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = list(shingle_sets(batch["text"], shingle_words))
            columns = (
                batch["doc_id"],
                list(map(len, sets)),
                list(map(bitmap, sets)),
                list(map(bytes, sets)),
            )
            yield pa.record_batch(
                list(columns), ["node", "n_shingles", "bitmap", "shingles"]
            )

    return texts.mapInArrow(
        shingle_partition, "node long, n_shingles long, bitmap binary, shingles binary"
    )


def _find_candidate_buckets(distinct_sets: DataFrame) -> DataFrame:
    """Return the members of buckets with at least two sets, including at least one ``resident``.

    Each row carries the bucket's ``size`` and ``leader``, its smallest resident id.
    """
    bucket_keys = distinct_sets.selectExpr(
        "node", "stack(2, true, own_keys, false, lower_keys) AS (resident, keys)"
    )
    members = bucket_keys.select(
        explode("keys").alias("bucket"), *_BUCKET_MEMBER_COLUMNS
    )
    leader = F.min(when(col("resident"), col("node")))
    buckets = members.groupBy("bucket").agg(
        count("*").alias("size"), leader.alias("leader")
    )
    candidate_buckets = scratch.stage(
        buckets.filter("size > 1 AND leader IS NOT NULL"), "buckets"
    )
    return _skew_join(members, candidate_buckets, "bucket", counted_in="size")


def _assign_cohorts(bucket_members: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    """Assign each set, per band, to the cohort identified by the ``leader`` of its largest bucket.

    Near-duplicates usually get the same leader, so they are compared in one tile however many buckets they share.
    """
    leaders = bucket_members.groupBy(*_BUCKET_MEMBER_COLUMNS).agg(
        F.min(struct(-col("size"), "leader"))["leader"].alias("leader")
    )
    with_sizes = leaders.join(
        growing(distinct_sets.select("node", "n_shingles", "band")), "node"
    )
    band = when(col("resident"), col("band")).otherwise(col("band") - 1).alias("band")
    return with_sizes.select(
        *_BUCKET_MEMBER_COLUMNS,
        "n_shingles",
        band,
        col("leader").alias("cohort"),
        lit(False).alias("settled"),
    )


def _node_block() -> Column:
    return pmod(xxhash64("node"), "blocks")


def _assign_tiles(df: DataFrame, block: Column, other_block: Column) -> DataFrame:
    """Assign each row to the tile keyed by the unordered pair of ``block`` and ``other_block``."""
    return df.select(
        least(block, other_block),
        greatest(block, other_block),
        block <= other_block,
        block >= other_block,
        *_BUCKET_MEMBER_COLUMNS,
    ).toDF(*_TILE_KEYS, "is_left", "is_right", *_BUCKET_MEMBER_COLUMNS)


def _group_by_tile(tiles: DataFrame, sets: DataFrame) -> GroupedData:
    # Tiles are compute-heavy for their size, so set the partition count explicitly to prevent AQE coalescing.
    num_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        sets.join(growing(tiles), "node")
        .repartition(num_partitions, *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
    )


def _skew_join(
    left: DataFrame,
    right: DataFrame,
    *keys: str,
    how: str = "inner",
    counted_in: str | None = None,
) -> DataFrame:
    """Join two DataFrames that both scale with the corpus, salting hot keys to handle skew."""
    left, right = salt_hot_keys(left, right, keys, counted_in)
    return left.join(growing(right), [*keys, SALT_COL], how).drop(SALT_COL)
