"""Record linkage for works that are the same paper but share no DOI, such as versions and preprints.

Two works link if at least one has no DOI, their years are close, they share an author name and their
titles share most words. Works with the same title words, author name and year form an equivalence *class*,
which is processed as one row regardless of its size. Classes are matched by a set-similarity join with
prefix, length and position filters (Xiao et al., 2008), blocking on author name, year and a rare word.
Most works share no bucket with another, and are pruned using hashed keys before any title is shuffled.
"""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_intersect,
    arrays_zip,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    isnull,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from citelake.config import LinkSettings
from citelake.functions.identifiers import bare_doi, folded
from citelake.operators.components import connected_components
from citelake.operators.curation import (
    build_curated_tables,
    select_preferred_records,
    resolve_citations,
)
from citelake.operators.relational import BloomKeyFilter, stage_ids, union_all
from citelake.scratch import StagedTable, stage
from citelake.session import run_in_parallel

# The join is exact under any fixed word order. Ranking this many common words is enough to make it selective.
_MAX_COMMON_WORDS = 100_000
# In buckets with more probes than this, every class is first compared with a single leader probe.
_LARGE_BUCKET_THRESHOLD = 32

_CLASS_KEYS = ["title_key", "name", "year"]
_BUCKET_KEYS = ["name", "bucket_year", "word"]


def link_works(works: DataFrame, settings: LinkSettings = LinkSettings()) -> DataFrame:
    """Map each deduplicated record to its paper's canonical ``kept_work_id``, with the paper's work and DOI counts.

    A paper is a connected component of the link graph, even if that spans several DOIs. The canonical
    work is selected by the same rules as when deduplicating by DOI.
    """
    if (
        not 0 < settings.title_percent <= 100
        or settings.min_title_words < 1
        or settings.max_year_gap < 0
    ):
        raise ValueError(
            "linking needs 0 < title_percent <= 100, min_title_words >= 1 and max_year_gap >= 0"
        )
    features = works.select(
        monotonically_increasing_id().alias("node"),
        *("work_id", "source_id", "source", "ingested_at"),
        bare_doi("doi").alias("doi"),
        col("year").cast("bigint"),
        title_words("title").alias("words"),
        array_distinct(array_compact(transform("authors.name", folded))).alias("names"),
    )
    # Materialise the node ids so they stay stable if a task is retried.
    nodes = stage(features, "works", compact=True)
    clustered = nodes.drop("words", "names").join(
        connected_components(_links(nodes, settings)), "node", "left"
    )
    members = stage(clustered.withColumn("root", coalesce("root", "node")), "members")
    canonical = select_preferred_records(members, "root").select(
        "root", col("work_id").alias("kept_work_id")
    )
    sizes = members.groupBy("root").agg(
        count("*").alias("group_size"), count_distinct("doi").alias("doi_count")
    )
    papers = stage(canonical.join(sizes, "root"), "papers")
    return members.join(papers, "root").select(
        "work_id", "source_id", "kept_work_id", "group_size", "doi_count"
    )


def build_canonical_citations(works: DataFrame, links: DataFrame) -> DataFrame:
    """Build the citations between canonical works, including those made or received by any of their versions."""
    return remap_citations(resolve_citations(works), get_remapped_works(links))


def remap_citations(citations: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Replace each remapped ``work_id`` in the citations with its ``kept_work_id``, then deduplicate.

    Citations between different versions of one paper are dropped rather than treated as self-citations.
    """
    edges = citations.withColumn(
        "cites_itself", col("citing_work_id") == col("cited_work_id")
    )
    for id_col in ("citing_work_id", "cited_work_id"):
        joined = edges.join(
            id_mapping.select(col("work_id").alias(id_col), "kept_work_id"),
            id_col,
            "left",
        )
        edges = joined.withColumn(id_col, coalesce("kept_work_id", id_col)).drop(
            "kept_work_id"
        )
    valid_edges = edges.filter("cites_itself OR citing_work_id != cited_work_id")
    return valid_edges.select("citing_work_id", "cited_work_id").distinct()


def build_linked_tables(
    works: DataFrame, settings: LinkSettings = LinkSettings()
) -> dict[str, DataFrame]:
    """Build the curated tables with one work per paper, plus ``work_links``, from stored, deduplicated records.

    Non-canonical records are preserved in full in ``work_versions``, since a later merge may need them.
    """
    links = stage(link_works(works, settings), "work-links")
    id_mapping = get_remapped_works(links)
    return build_curated_tables(works.join(id_mapping, "work_id", "left_anti")) | {
        "citations": remap_citations(resolve_citations(works), id_mapping),
        "work_links": links,
        "work_versions": works.join(id_mapping, "work_id"),
    }


def get_remapped_works(links: DataFrame) -> DataFrame:
    """Return the mapping from each non-canonical ``work_id`` to its ``kept_work_id``."""
    return stage_ids(
        links.filter("work_id != kept_work_id").select("work_id", "kept_work_id"),
        "moved",
    )


def title_words(title: Column | str) -> Column:
    """Tokenize a title into its distinct alphanumeric words, lower-cased and sorted."""
    words = regexp_extract_all(title, lit(r"[\p{L}\p{Nd}]+"), 0)
    return sort_array(array_distinct(transform(words, lower)))


def _links(works: DataFrame, settings: LinkSettings) -> DataFrame:
    """Return an edge list with the same connected components as the full set of pairwise links.

    A work without a DOI links to every work in its own class and in each matching class. In both cases
    the class ends up connected, so a star centred on its first node replaces all of its pairwise edges.
    """
    eligible = works.filter(
        (size("words") >= settings.min_title_words) & col("year").isNotNull()
    )
    with_prefixes = _make_prefix_builder(eligible, settings)
    eligible = stage(
        _build_candidate_filter(with_prefixes(eligible), settings).thin(
            eligible, "node"
        ),
        "candidates",
    )
    eligible = eligible.withColumn(
        "title_key", unhex(substring(sha2(concat_ws(" ", "words"), 256), 1, 32))
    )
    authorships = eligible.select(
        "node", "doi", "title_key", "year", explode("names").alias("name")
    )
    grouped = authorships.groupBy(*_CLASS_KEYS).agg(
        F.min("node").alias("first"),
        count("*").alias("works"),
        bool_or(isnull("doi")).alias("lacks_doi"),
    )
    classes, titles = run_in_parallel(
        works.sparkSession,
        lambda: stage(grouped, "classes"),
        lambda: stage(
            with_prefixes(eligible.select("title_key", "words").distinct()), "titles"
        ),
    )
    matches = stage(_find_matching_classes(classes, titles, settings), "matches")

    multi_work_classes = classes.filter("works > 1")
    matched = matches.select("name", col("other_first").alias("first"))
    matched_doi_classes = multi_work_classes.filter("NOT lacks_doi").join(
        matched, ["name", "first"], "left_semi"
    )
    connected = stage(
        multi_work_classes.filter("lacks_doi").unionByName(matched_doi_classes),
        "connected-classes",
    )
    return (
        authorships.join(connected, _CLASS_KEYS)
        .select("node", "first")
        .union(matches.select("first", "other_first"))
    )


def _make_prefix_builder(
    works: DataFrame, settings: LinkSettings
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds each title's ``size`` and ``prefix`` for prefix filtering.

    The prefix holds the title's rarest words: one more than the number a matching title may be missing.
    """
    word_counts = works.select(explode("words").alias("word")).groupBy("word").count()
    common_words = (
        word_counts.orderBy(desc("count"), "word").limit(_MAX_COMMON_WORDS).toArrow()
    )
    ranked_words = common_words.sort_by(
        [("count", "ascending"), ("word", "ascending")]
    )["word"].combine_chunks()
    broadcast_words = works.sparkSession.sparkContext.broadcast(ranked_words)

    @arrow_udf("array<int>")
    def rank_by_frequency(words: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            words.offsets,
            pc.index_in(words.values, broadcast_words.value).fill_null(-1),
        )

    rarest_first = sort_array(arrays_zip("commonness", "words"))["words"]
    max_unmatched = expr(f"size(words) * {100 - settings.title_percent} DIV 100")
    prefix_cols = {
        "size": size("words"),
        "prefix": F.slice(rarest_first, 1, max_unmatched + 1),
    }
    return (
        lambda titles: titles.withColumn("commonness", rank_by_frequency("words"))
        .withColumns(prefix_cols)
        .drop("commonness")
    )


def _build_candidate_filter(works: DataFrame, settings: LinkSettings) -> BloomKeyFilter:
    """Build a Bloom filter of the nodes in buckets with several entries, at least one of which lacks a DOI.

    No other node can have a link.
    """
    spark = works.sparkSession
    blocking_keys = works.select(
        "node", "year", "names", "prefix", isnull("doi").alias("lacks_doi")
    )
    year_gap = col("lacks_doi").cast("int") * settings.max_year_gap
    entries = (
        stage(blocking_keys, "prefixes", compact=True)
        .withColumn("name", explode("names"))
        .withColumn("word", explode("prefix"))
        .withColumn(
            "bucket_year",
            explode(sequence(col("year") - year_gap, col("year") + year_gap)),
        )
        .select("node", "lacks_doi", xxhash64(*_BUCKET_KEYS).alias("bucket"))
    )
    buckets = entries.groupBy("bucket").agg(
        ((count("*") > 1) & bool_or("lacks_doi")).alias("is_shared")
    )
    shared_buckets = StagedTable(
        buckets.filter("is_shared").select("bucket"), "shared-buckets", size=count("*")
    )
    prefiltered = BloomKeyFilter(
        shared_buckets.read(spark), shared_buckets.totals["size"]
    ).thin(entries, "bucket")
    candidate_nodes = (
        prefiltered.join(shared_buckets.read(spark), "bucket", "left_semi")
        .select("node")
        .distinct()
    )
    staged_nodes = StagedTable(candidate_nodes, "meeting-nodes", size=count("*"))
    return BloomKeyFilter(staged_nodes.read(spark), staged_nodes.totals["size"])


def _find_matching_classes(
    classes: DataFrame, titles: DataFrame, settings: LinkSettings
) -> DataFrame:
    """Return the author ``name`` and first nodes of linked class pairs, where the probing class lacks a DOI.

    Each class is indexed in one bucket per prefix word. A class that lacks a DOI also probes those
    buckets in neighbouring years. Pairs already connected through a bucket's leader are skipped.
    """
    entries = classes.join(titles, "title_key").withColumn("bucket_year", col("year"))
    entries = entries.select(
        *_CLASS_KEYS, "bucket_year", "first", "lacks_doi", "size", posexplode("prefix")
    )
    entries = entries.withColumnsRenamed({"pos": "place", "col": "word"})
    years = sequence(
        col("year") - settings.max_year_gap, col("year") + settings.max_year_gap
    )
    probes = entries.filter("lacks_doi").withColumn("bucket_year", explode(years))
    leader_matches = stage(
        _match_bucket_leaders(
            probes, entries.filter("NOT lacks_doi"), titles, settings
        ),
        "led",
    )
    followers = leader_matches.select(
        *_BUCKET_KEYS, col("other_first").alias("first"), lit(True).alias("follows")
    )
    probes, entries = (
        df.join(followers, [*_BUCKET_KEYS, "first"], "left").fillna(False)
        for df in (probes, entries)
    )

    follows_join_key = explode(
        when(col("follows"), lit([False])).otherwise(lit([False, True]))
    )
    other_entries = _with_other_prefix(
        entries, "title_key", "year", "first", "lacks_doi", "size", "place", "follows"
    )
    pairs = probes.withColumn("other_follows", follows_join_key).join(
        other_entries, [*_BUCKET_KEYS, "other_follows"]
    )
    # Position filter: only words from the first common one onwards can overlap. This subsumes the length filter.
    max_overlap = least(
        col("size") - col("place"), col("other_size") - col("other_place")
    )
    candidates = pairs.filter("first < other_first OR NOT other_lacks_doi").filter(
        _is_enough(max_overlap, settings)
    )
    candidates = candidates.select(
        "name", "first", "other_first", "title_key", "other_title_key"
    ).distinct()
    matches = _filter_similar_titles(
        candidates, titles, settings
    ), leader_matches.filter("first != other_first")
    return union_all(df.select("name", "first", "other_first") for df in matches)


def _match_bucket_leaders(
    probes: DataFrame, doi_entries: DataFrame, titles: DataFrame, settings: LinkSettings
) -> DataFrame:
    """Return the classes that link with the leader (first probe) of a large bucket, e.g. all parts of a long series."""
    first_probe = F.min(
        struct(F.abs(col("year") - col("bucket_year")), "first", "title_key", "year")
    )
    buckets = probes.groupBy(*_BUCKET_KEYS).agg(
        first_probe.alias("leader"), count("*").alias("probes")
    )
    large_buckets = buckets.filter(col("probes") > _LARGE_BUCKET_THRESHOLD)
    leaders = stage(
        large_buckets.select(
            *_BUCKET_KEYS, "leader.first", "leader.title_key", "leader.year"
        ),
        "leaders",
    )
    members = _with_other_prefix(
        probes.union(doi_entries).select(*leaders.columns), "first", "title_key", "year"
    )
    pairs = members.join(leaders, _BUCKET_KEYS).filter(
        F.abs(col("year") - col("other_year")) <= settings.max_year_gap
    )
    return _filter_similar_titles(pairs, titles, settings).select(
        *_BUCKET_KEYS, "first", "other_first"
    )


def _filter_similar_titles(
    pairs: DataFrame, titles: DataFrame, settings: LinkSettings
) -> DataFrame:
    words = titles.select("title_key", "words", "size")
    pairs_with_words = pairs.join(words, "title_key").join(
        _with_other_prefix(words, *words.columns), "other_title_key"
    )
    return pairs_with_words.filter(
        _is_enough(size(array_intersect("words", "other_words")), settings)
    )


def _is_enough(overlap: Column, settings: LinkSettings) -> Column:
    return 100 * overlap >= settings.title_percent * (
        col("size") + col("other_size") - overlap
    )


def _with_other_prefix(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumnsRenamed({name: f"other_{name}" for name in columns})
