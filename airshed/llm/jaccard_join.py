"""Exact Jaccard self-join on word shingles using vertical partitioning, returning links or connected components.

The shingle hash space is range-partitioned into fragments, and each set is split into one segment per fragment. The
overlap of two sets is counted per fragment, in separate tasks, and summed; see Rong et al., "Fast and Scalable
Distributed Set Similarity Joins for Big Data Analytics" (2017).

Candidates come from prefix filtering: two similar sets share a *probe*, one of the rarest shingles of each. For
components, all sets with the same probe are first compared with one pivot, which connects n near-duplicates in about
n comparisons. Sets are then compared only across the components found so far, which finds every remaining link that
would merge two components.
"""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from airshed.llm.components import find_connected_components
from airshed.llm.shingles import build_shingle_table
from airshed.llm.tables import (
    Store,
    lasting_table,
    lookup_join,
    skew_join,
    text_version,
    working_tables,
)

SHINGLE_WORDS = 5
THRESHOLD = 0.75
FRAGMENT_BITS = 2
SIGNATURE_WORDS = 8


class SimilarityLinks(NamedTuple):
    """All links found by a self-join. Documents with identical shingle sets are represented by their smallest id.

    ``pairs`` has one row per link between two representatives: ``doc_id``, the smaller ``other_id`` and
    their ``similarity``. ``members`` has one row per document: ``doc_id``, ``n_shingles``, ``representative``
    and ``n_links``, the number of other documents it is linked to, including duplicates.
    """

    pairs: DataFrame
    members: DataFrame


def find_similarity_components(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component) for each document.

    Words are split on ASCII whitespace, with A to Z lower-cased. Two documents are linked if their shingle sets
    have a Jaccard similarity of at least ``threshold``. Shingles are compared by 64-bit hashes, and identical sets
    are deduplicated before the join.

    A text with too few words has one shingle. A null or blank text has none and is never linked. Rows with a null
    id are dropped. Rows that share an id are treated as one document, using the text with the largest hash.
    """
    ratio = _validate_similarity_params(shingle_words, threshold)
    with working_tables(docs.sparkSession) as store:
        members, digests, sets = _deduplicate_sets(docs, shingle_words, ratio, store)
        labels = _with_component(
            digests, _find_component_roots(sets, ratio, store)
        ).select("digest", "component")
        linked = skew_join(
            members.filter(isnotnull("digest")),
            labels,
            ["digest"],
            "doc_id",
            sizes=digests,
        )
        isolated = members.filter(isnull("digest")).select(
            "doc_id", "size", col("doc_id").alias("component")
        )
        return lasting_table(
            linked.select(isolated.columns)
            .union(isolated)
            .toDF("doc_id", "n_shingles", "component_id")
        )


def find_similarity_links(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> SimilarityLinks:
    """Return all similarity links, with the same tokenization and edge cases as :func:`find_similarity_components`.

    Duplicates add no pairs, but n distinct, mutually similar sets have n (n - 1) / 2 links, and the cost grows with
    that number. Use :func:`find_similarity_components` if only the clusters are needed.
    """
    ratio = _validate_similarity_params(shingle_words, threshold)
    with working_tables(docs.sparkSession) as store:
        members, digests, sets = _deduplicate_sets(docs, shingle_words, ratio, store)
        ranked = store(_rank_probes(sets, ratio, store))
        probe_index = store(
            _build_probe_index(ranked, ratio, store).drop("pivot")
        ).withColumn("component", col("node"))
        links = store(
            _links(
                store(
                    _find_cross_component_candidates(probe_index, ranked, ratio, store)
                ),
                sets,
                ratio,
            )
        )

        edges = links.select("node", "other").union(links.select("other", "node"))
        doc_counts = digests.select(
            col("node").alias("other"), col("count").alias("copies")
        )
        degrees = (
            lookup_join(edges, doc_counts, ["other"])
            .groupBy("node")
            .agg(F.sum("copies").alias("partners"))
        )
        link_counts = digests.join(degrees, "node", "left").selectExpr(
            "digest",
            "node AS representative",
            "count - 1 + coalesce(partners, 0) AS n_links",
        )
        linked = skew_join(
            members.filter(isnotnull("digest")),
            link_counts,
            ["digest"],
            "doc_id",
            sizes=digests,
        )
        isolated = members.filter(isnull("digest")).selectExpr(
            "doc_id", "size", "doc_id representative", "0L n_links"
        )
        return SimilarityLinks(
            lasting_table(links.toDF("doc_id", "other_id", "similarity")),
            lasting_table(
                linked.select(isolated.columns)
                .union(isolated)
                .withColumnRenamed("size", "n_shingles")
            ),
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the row with the smallest id in each component from :func:`find_similarity_components`.

    All columns are preserved. At most one row is kept per id. Rows with a null id are deduplicated by text.
    """
    duplicates = find_similarity_components(docs, shingle_words, threshold).filter(
        "doc_id != component_id"
    )
    keyed_docs = docs.select("doc_id", text_version(), struct("*").alias("row"))
    null_id_key = when(isnull("doc_id"), col("version")).otherwise(0).alias("nameless")
    deduplicated = keyed_docs.groupBy("doc_id", null_id_key).agg(
        max_by("row", "version").alias("row")
    )
    duplicate_keys = lasting_table(
        duplicates.select("doc_id", lit(0).cast("long").alias("nameless"))
    )
    return deduplicated.join(duplicate_keys, ["doc_id", "nameless"], "anti").select(
        "row.*"
    )


def _validate_similarity_params(shingle_words: int, threshold: float) -> Fraction:
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("the threshold must lie in (0, 1] and a shingle needs a word")
    return Fraction(threshold).limit_denominator(10_000)


def _deduplicate_sets(
    docs: DataFrame, shingle_words: int, ratio: Fraction, store: Store
) -> tuple[DataFrame, ...]:
    """Return each document's set digest, the representative ``node`` of each linkable digest, and that node's set."""
    with working_tables(docs.sparkSession) as temp_store:
        shingled = build_shingle_table(docs, shingle_words, ratio, temp_store)
        unique_docs = shingled.groupBy("doc_id").agg(
            F.max(struct("version", "size", "digest")).alias("set")
        )
        members = store(unique_docs.select("doc_id", "set.size", "set.digest"))
        by_digest = members.filter(isnotnull("digest")).groupBy("digest")
        digests = store(
            by_digest.agg(F.min("doc_id").alias("node"), count("*").alias("count"))
        )
        representatives = lookup_join(
            shingled.withColumnRenamed("doc_id", "node"),
            digests,
            ["node", "digest"],
            "semi",
        )
        return (
            members,
            digests,
            store(
                representatives.dropDuplicates(["node", "digest"]).select(
                    "node", "size", "shingles"
                )
            ),
        )


def _find_component_roots(sets: DataFrame, ratio: Fraction, store: Store) -> DataFrame:
    """Return ``(node, parent)`` for every set linked, directly or transitively, to one with a smaller id."""
    ranked = store(_rank_probes(sets, ratio, store))
    probe_index = store(_build_probe_index(ranked, ratio, store))
    may_match_pivot = (col("node") != col("pivot.node")) & _meets_threshold(
        least("remaining", "pivot.remaining"), col("size") + col("pivot.size"), ratio
    )
    pivot_pairs = store(
        probe_index.filter(may_match_pivot)
        .select("node", col("pivot.node").alias("other"))
        .distinct()
    )
    roots = find_connected_components(
        _links(pivot_pairs, sets, ratio).drop("similarity"), store
    )

    candidates = store(
        _find_cross_component_candidates(
            _with_component(probe_index.drop("pivot"), roots), ranked, ratio, store
        )
    )
    if candidates.isEmpty():
        return roots
    new_links = store(_links(candidates, sets, ratio).drop("similarity"))
    return (
        roots
        if new_links.isEmpty()
        else find_connected_components(roots.union(new_links), store)
    )


def _links(pairs: DataFrame, sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return ``(node, other, similarity)`` for the pairs whose overlap, summed over fragments, meets the threshold."""
    half = 1 << (FRAGMENT_BITS - 1)
    parts = transform(
        sequence(lit(-half), lit(half - 1)),
        lambda fragment: F.filter(
            "shingles",
            lambda shingle: shiftright(shingle, 64 - FRAGMENT_BITS) == fragment,
        ),
    )
    nodes = pairs.select(explode(array("node", "other")).alias("node")).distinct()
    candidate_sets = lookup_join(sets, nodes, ["node"], "semi")
    segments = candidate_sets.select(
        "node", "size", posexplode(parts).alias("fragment", "part")
    )
    other_segments = segments.toDF("other", "other_size", "fragment", "other_part")
    fragments = explode(sequence(lit(0), lit(2 * half - 1)))
    key_counts = pairs.groupBy("other").count().withColumn("fragment", fragments)

    segment_pairs = skew_join(
        pairs.join(segments, "node"),
        other_segments,
        ["other", "fragment"],
        "node",
        key_counts,
    )
    overlaps = segment_pairs.groupBy(
        "node", "other", (col("size") + col("other_size")).alias("total")
    ).agg(F.sum(size(array_intersect("part", "other_part"))).alias("overlap"))
    similar_pairs = overlaps.filter(
        _meets_threshold(col("overlap"), col("total"), ratio)
    )
    return similar_pairs.selectExpr(
        "node", "other", "overlap / (total - overlap) AS similarity"
    )


def _rank_probes(sets: DataFrame, ratio: Fraction, store: Store) -> DataFrame:
    """Return each set's ``probes``, rarest first, with the count and parity ``signature`` of its shared shingles."""
    postings = sets.select("node", "size", explode("shingles").alias("shingle"))
    doc_freqs = store(postings.groupBy("shingle").count().filter("count > 1"))
    word = pmod(shiftright("shingle", 6), SIGNATURE_WORDS)
    mask = expr("shiftleft(1L, int(shingle & 63))")
    ranked = (
        skew_join(postings, doc_freqs, ["shingle"], "node", sizes=doc_freqs)
        .groupBy("node", "size")
        .agg(
            count("*").alias("n_shared"),
            sort_array(collect_list(struct("count", "shingle")))["shingle"].alias(
                "by_rarity"
            ),
            array(
                *(
                    bit_xor(when(word == i, mask).otherwise(0))
                    for i in range(SIGNATURE_WORDS)
                )
            ).alias("signature"),
        )
    )
    min_overlap = expr(
        f"(size * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator}"
    )
    probes = F.slice("by_rarity", 1, (col("n_shared") - min_overlap + 1).cast("int"))
    return (
        ranked.filter(col("n_shared") >= min_overlap)
        .withColumn("probes", probes)
        .drop("by_rarity")
    )


def _build_probe_index(ranked: DataFrame, ratio: Fraction, store: Store) -> DataFrame:
    """Build an inverted index from probes to sets. A probe's ``pivot`` is the set with the most threshold slack.

    Applies a positional filter: if a probe is the rarest shingle two sets share, their overlap is at most the
    ``remaining`` shingles of either from that position on. An entry is pruned if that bound misses the threshold
    even against the probe's smallest set.
    """
    probes = ranked.select(
        "node", "size", "n_shared", posexplode("probes").alias("rank", "probe")
    )
    probes = probes.select(
        "probe", "node", "size", (col("n_shared") - col("rank")).alias("remaining")
    )
    shortfall = col("size") * ratio.numerator - col("remaining") * (
        ratio.numerator + ratio.denominator
    )
    probe_stats = probes.groupBy("probe").agg(
        count("*").alias("count"),
        F.min("size").alias("smallest"),
        F.min(struct(shortfall.alias("shortfall"), "node", "size", "remaining")).alias(
            "pivot"
        ),
    )
    probe_stats = store(probe_stats.filter("count > 1"))
    joined = skew_join(probes, probe_stats, ["probe"], "node", sizes=probe_stats)
    candidates = joined.filter(
        _meets_threshold(col("remaining"), col("size") + col("smallest"), ratio)
    )
    return candidates.select(*probes.columns, "pivot")


def _find_cross_component_candidates(
    probe_index: DataFrame, ranked: DataFrame, ratio: Fraction, store: Store
) -> DataFrame:
    """Return the ``(node, other)`` pairs that share a probe, differ in ``component`` and pass the overlap bounds.

    Applies the positional filter of :func:`_build_probe_index` and a bitmap filter: each bit in which two signatures
    differ implies a shingle that is in only one of the sets.
    """
    component_counts = probe_index.groupBy("probe", "component").count()
    probe_stats = component_counts.groupBy("probe").agg(
        F.sum("count").alias("count"),
        F.max(struct("count", "component")).alias("largest"),
    )
    cross_component_probes = store(probe_stats.filter("count > largest.count"))
    entries = store(
        lookup_join(probe_index, cross_component_probes, ["probe"], spread_by="node")
        .join(ranked.select("node", "n_shared", "signature"), "node")
        .select(
            "probe",
            (col("component") != col("largest.component")).alias("outsider"),
            struct(
                "node", "component", "size", "remaining", "n_shared", "signature"
            ).alias("a"),
        )
    )
    minority_entries = entries.filter("outsider").select("probe", col("a").alias("b"))
    hamming_distance = sum(
        bit_count(col("a.signature")[i].bitwiseXOR(col("b.signature")[i]))
        for i in range(SIGNATURE_WORDS)
    )
    max_overlap = least(
        "a.remaining",
        "b.remaining",
        shiftright(expr("a.n_shared + b.n_shared") - hamming_distance, 1),
    )
    return (
        skew_join(
            entries, minority_entries, ["probe"], "a.node", sizes=cross_component_probes
        )
        .filter("a.component != b.component AND (NOT outsider OR a.node < b.node)")
        .filter(_meets_threshold(max_overlap, expr("a.size + b.size"), ratio))
        .select(
            greatest("a.node", "b.node").alias("node"),
            least("a.node", "b.node").alias("other"),
        )
        .distinct()
    )


def _with_component(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = lookup_join(rows, roots, ["node"], "left")
    return joined.withColumn("component", coalesce("parent", "node")).drop("parent")


def _meets_threshold(overlap: Column, total_size: Column, ratio: Fraction) -> Column:
    """Check the Jaccard threshold from two sets' overlap and summed sizes, using exact integer arithmetic."""
    return (
        overlap * (ratio.numerator + ratio.denominator) >= total_size * ratio.numerator
    )
