"""Author disambiguation, needed because name-based ids merge namesakes and split spelling variants."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat_ws,
    count,
    count_distinct,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    transform,
)

from citelake.functions.arrays import head, array_or_empty
from citelake.functions.identifiers import folded, name_id
from citelake.operators.components import connected_components
from citelake.operators.curation import dedup_works, normalize_records
from citelake.operators.rankings import by_total
from citelake.operators.relational import top_k, union_all
from citelake.scratch import stage


def build_works_with_credits(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Return deduplicated works with a ``credits`` array of each author's ``name``, ``orcid`` and ``affiliations``."""

    def build_credit(author: Column, source: str) -> Column:
        if source == "openalex":
            orcid = author["orcid"]
            affiliations = author["affiliations"]
        else:
            orcid = lit(None).cast("string")
            affiliations = array(author["affiliation"])
        return struct(
            author["name"].alias("name"),
            orcid.alias("orcid"),
            affiliations.alias("affiliations"),
        )

    def with_credits(source: str) -> DataFrame:
        return raw[source].withColumn(
            "credits", transform("authors", lambda author: build_credit(author, source))
        )

    return dedup_works(
        normalize_records({source: with_credits(source) for source in raw}, "credits")
    )


def explode_credits(works: DataFrame) -> DataFrame:
    """Explode the output of :func:`build_works_with_credits` into one row per authorship (work and author position)."""
    authorships = works.select(
        "work_id", posexplode("credits").alias("position", "credit")
    )
    return authorships.select("work_id", "position", "credit.*")


def resolve_people(authorships: DataFrame) -> DataFrame:
    """Assign each authorship a ``person_id``, along with that person's distinct paper and ORCID counts.

    Authorships match if they share an ORCID, or a name and an affiliation, ignoring case and surrounding
    spaces. Each connected component of matches is one person, identified by their first authorship.
    Because matching is transitive, a person can have several ORCIDs, which indicates a conflict.
    """
    nodes = authorships.select(
        monotonically_increasing_id().alias("node"),
        "work_id",
        "position",
        name_id("name").alias("author_id"),
        folded("name").alias("name"),
        folded("orcid").alias("orcid"),
        array_compact(transform(array_or_empty("affiliations"), folded)).alias(
            "affiliations"
        ),
    )
    # Materialise the generated ids so that they stay stable across task retries.
    nodes = stage(nodes, "slots")
    clustered = nodes.join(connected_components(_links(nodes)), "node", "left")
    members = stage(
        clustered.withColumn("root", coalesce("root", "node")).drop(
            "name", "affiliations"
        ),
        "members",
    )
    people = members.groupBy("root").agg(
        F.min(struct("work_id", "position")).alias("first"),
        count_distinct("work_id").alias("paper_count"),
        count_distinct("orcid").alias("orcid_count"),
    )
    person_id = concat_ws(":", "first.work_id", "first.position").alias("person_id")
    return members.join(stage(people, "people"), "root").select(
        "work_id", "position", "author_id", person_id, "paper_count", "orcid_count"
    )


def rank_top_people(
    authorships: DataFrame, people: DataFrame, metrics: DataFrame, limit: int = 500
) -> DataFrame:
    """Rank the people from :func:`resolve_people` by total PageRank and, separately, by total citations.

    Every authorship gets full credit for its work. Name and affiliation come from the person's first authorship.
    """
    totals = (
        people.join(metrics, "work_id")
        .groupBy("person_id", "paper_count", "orcid_count")
        .agg(
            F.sum("pagerank").alias("total_pagerank"),
            F.sum("citation_count").alias("total_citations"),
            count("*").alias("slot_count"),
        )
    )
    totals = stage(totals, "totals")
    ranked = union_all(
        top_k(totals, [by_total(sort_by), "person_id"], limit).withColumn(
            "sort_by", lit(sort_by)
        )
        for sort_by in ("pagerank", "citations")
    )
    with_names = authorships.withColumn(
        "person_id", concat_ws(":", "work_id", "position")
    ).join(ranked, "person_id")
    return with_names.select(
        "sort_by",
        "person_id",
        "rank",
        "name",
        head("affiliations").alias("affiliation"),
        "total_pagerank",
        "total_citations",
        "paper_count",
        "slot_count",
        "orcid_count",
    )


def _links(nodes: DataFrame) -> DataFrame:
    """Build edges from each node to the lowest node id with the same match key, avoiding an all-pairs self-join."""
    orcid_keys = nodes.filter("orcid IS NOT NULL").select(
        "node", array("orcid").alias("evidence")
    )
    affiliated = nodes.filter("name IS NOT NULL").select(
        "node", "name", explode("affiliations").alias("affiliation")
    )
    match_keys = orcid_keys.union(
        affiliated.select("node", array("name", "affiliation"))
    )
    key_groups = match_keys.groupBy("evidence").agg(
        F.min("node").alias("first"), count("*").alias("slots")
    )
    return match_keys.join(
        stage(key_groups.filter("slots > 1"), "evidence"), "evidence"
    ).select("node", "first")
