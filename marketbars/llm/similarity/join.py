"""Link documents with similar word shingle sets and label the resulting connected components.

1. Prune sets with too many corpus-unique shingles to reach the threshold (``shingles``).
2. Deduplicate identical sets, using the minimum ``doc_id`` as the representative.
3. In large near-duplicate groups, link the sets near the centroid without pairwise comparison (``groups``).
4. Cluster highly similar sets into families of bounded size (``families``).
5. Generate candidate family pairs using a prefix index with block skipping (``skip_index``).
6. Derive exact overlaps from those of the family pivots, and merge the links into connected components.

No step introduces false negatives. The only approximation is that shingles are represented by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.corpus import (
    broadcast_if_small,
    select_id_and_text,
    deduplicate_by_doc_id,
    filter_by_doc_ids,
    stage_python_pass,
    exclude_doc_ids,
)
from marketbars.llm.lookups import lookup_join
from marketbars.llm.similarity.families import (
    MAX_FAMILY_SETS,
    compare_families,
    build_families,
)
from marketbars.llm.similarity.groups import elect_leaders, find_cores
from marketbars.llm.similarity.shingles import count_shared_shingles, build_shingle_sets
from marketbars.llm.similarity.skip_index import MAX_LIST_ENTRIES, find_candidate_pairs
from marketbars.operators.graphs import connected_components
from marketbars.sources.workspace import stage


@dataclass(frozen=True)
class JoinSettings:
    """Configuration for the similarity join.

    ``shingle_words`` and ``similarity`` define a link. The other fields bound per-task memory and do not affect the result.
    """

    shingle_words: int = 5
    similarity: float = 0.75
    family_sets: int = MAX_FAMILY_SETS
    list_entries: int = MAX_LIST_ENTRIES

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.family_sets, self.list_entries) < 1
        ):
            raise ValueError(
                f"The similarity must lie in (0, 1] and the sizes be positive: {self}"
            )

    @property
    def threshold(self) -> Fraction:
        """The similarity as a fraction, so that rounding cannot exclude pairs exactly at the threshold."""
        return Fraction(self.similarity).limit_denominator(1_000_000)


def jaccard_join(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Self-join on Jaccard similarity and return ``doc_id, n_shingles, component_id, n_links`` per document.

    Text is split on ASCII whitespace, and only A-Z is lowercased. ``component_id`` is the minimum ``doc_id``
    in the document's connected component, and ``n_links`` is the number of directly linked documents.

    A text shorter than the shingle size produces one shingle. A null or blank text has no shingles and no
    links. Long texts are not truncated. Rows are deduplicated by ``doc_id``, keeping the maximum text; rows
    with a null ``doc_id`` are dropped, and other columns are ignored.
    """
    return _similarity_join(
        deduplicate_by_doc_id(select_id_and_text(documents)), settings, count_links=True
    )


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one row, with all columns, for the minimum ``doc_id`` in each ``jaccard_join`` component.

    Rows with a null ``doc_id`` or no words have no links, so they are all kept. Links are not counted here,
    which avoids comparing near-duplicates already known to be connected.
    """
    documents = deduplicate_by_doc_id(documents)
    components_df = _similarity_join(
        select_id_and_text(documents), settings, count_links=False
    )
    return exclude_doc_ids(
        documents, components_df.filter(F.col("doc_id") != F.col("component_id"))
    )


def _similarity_join(
    texts: DataFrame, settings: JoinSettings, count_links: bool
) -> DataFrame:
    threshold = settings.threshold
    texts = texts.filter(F.isnotnull("doc_id"))
    counts_df = stage_python_pass(
        count_shared_shingles(texts, settings.shingle_words), "shared-shingles"
    )
    can_reach_threshold = (
        F.col("n_shared") * threshold.denominator
        >= F.col("n_shingles") * threshold.numerator
    )
    candidates_df = filter_by_doc_ids(
        texts, counts_df.filter(can_reach_threshold & (F.col("n_shingles") > 0))
    )
    shingle_sets_df = stage_python_pass(
        build_shingle_sets(candidates_df, settings.shingle_words), "shingle-sets"
    )
    return counts_df.join(
        _link_sets(shingle_sets_df, settings, count_links), "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        *[F.coalesce("n_links", F.lit(0)).alias("n_links")] if count_links else [],
    )


def _link_sets(
    shingle_sets: DataFrame, settings: JoinSettings, count_links: bool
) -> DataFrame:
    grouped_df = shingle_sets.groupBy("digest", "signature").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    distinct_df = stage(grouped_df, "distinct-sets")
    leaders_df = stage(elect_leaders(distinct_df), "leaders")
    cores_df = find_cores(
        shingle_sets,
        leaders_df,
        settings.threshold,
        settings.family_sets,
        all_linked=count_links,
    )
    assigned_df = shingle_sets.join(
        broadcast_if_small(leaders_df.join(cores_df.drop("n_links"), "doc_id", "left")),
        "doc_id",
    )
    families_df = stage(build_families(assigned_df, settings.family_sets), "families")
    pairs_df = stage(
        find_candidate_pairs(families_df, settings.threshold, settings.list_entries),
        "candidates",
    )
    links_df = stage(
        compare_families(families_df, pairs_df, settings.threshold).union(cores_df),
        "links",
    )
    components_df = connected_components(
        links_df.select(
            F.col("doc_id").alias("source"), F.col("lowest").alias("target")
        )
    )
    link_counts_df = links_df.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
    joined_df = distinct_df.join(
        components_df.toDF("doc_id", "lowest"), "doc_id", "left"
    ).join(link_counts_df, "doc_id", "left")
    set_results_df = joined_df.select(
        "digest",
        F.coalesce("lowest", "doc_id").alias("component_id"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    return lookup_join(
        shingle_sets.select("doc_id", "digest"),
        stage(set_results_df, "answers"),
        ["digest"],
        ["doc_id"],
    ).drop("digest")
