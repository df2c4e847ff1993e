"""Near-duplicate clustering using an exact Jaccard self-join on word shingles and connected components."""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.llm.arrays import (
    to_list_array,
    flatten_lists,
    mix64,
    lengths_to_offsets,
    distinct_mask,
    salt_hashes_by_row,
)
from tallymart.llm.components import components_to_edges, find_connected_components
from tallymart.llm.exchange import HashedKeys, estimate_bucket_count, find_shared_keys
from tallymart.llm.signatures import PartEnum
from tallymart.llm.tasks import (
    join_lookup,
    select_texts_with_id,
    materialize_and_cleanup,
    with_text_columns,
)
from tallymart.llm.words import Words
from tallymart.operators.grouping import top_per_group
from tallymart.operators.joins import lookup
from tallymart.operators.lineage import release

# Factor by which the number of probes per unresolved signature grows in each iteration.
PROBE_GROWTH = 16
# Maximum probes per signature in one iteration; other members are deferred to later iterations, so no edge is lost.
# Up to this limit Spark selects the probes before the shuffle, so a hot signature is never collected in one task.
MAX_PROBES = 1000
# A shingle is rare if it occurs in at most this many sets. This tightens a pruning bound without affecting results.
MAX_RARE_DOC_FREQUENCY = 32

_MEMBER_COLUMNS = ("node", "size", "shared", "frequent", "rare_bits")


@dataclass(frozen=True)
class NearDuplicates:
    """The input `documents` with their cluster assignments, and the verified `links` that connect each cluster.

    A link (`first`, `second`, `jaccard`) joins two distinct shingle sets, each identified by its smallest document id.
    """

    documents: DataFrame
    links: DataFrame


def find_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> NearDuplicates:
    """Cluster documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    Adds `n_shingles` and `component_id`, the smallest id in the connected component. ASCII letters are lower-cased,
    and a text shorter than `width` words is a single shingle. Candidate pairs come from PartEnum signatures and are
    verified on the 64-bit hashes of all their shingles. A pair is skipped only if it is already connected, so the
    clusters are exact while thousands of near duplicates take linear work.

    A text that is null or has no words has no shingles and forms a singleton cluster. Rows with the same id are
    treated as copies of one document and get the same result. Rows with a null id are not compared and get nulls.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("the width must be positive and the threshold in (0, 1]")
    scheme = PartEnum(Fraction(threshold).limit_denominator(10_000))
    texts = select_texts_with_id(docs)
    fingerprints = with_text_columns(
        texts,
        partial(_fingerprint_texts, width),
        "size long, print1 long, print2 long",
        "text",
    )
    fingerprints = materialize_and_cleanup(fingerprints.drop("text"))
    fingerprint_cols = ["size", "print1", "print2"]
    nodes = (
        fingerprints.filter("size > 0")
        .groupBy(*fingerprint_cols)
        .agg(F.min("doc_id").alias("node"))
    )

    sets = _build_candidate_sets(texts, nodes, width, scheme.threshold)
    edges, components = _link_similar_sets(sets, scheme)
    release(sets)

    doc_components = lookup(
        lookup(fingerprints, nodes, fingerprint_cols, "left"),
        components,
        "node",
        "left",
    )
    assignments = doc_components.groupBy("doc_id").agg(
        F.max("size").alias("n_shingles"),
        F.min(F.coalesce("component", "node", "doc_id")).alias("component_id"),
    )
    return NearDuplicates(join_lookup(docs, assignments, "doc_id"), edges)


def _hash_shingles(width: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each distinct shingle in each text."""
    words = Words(pc.ascii_lower(texts))
    starts_by_length = {
        length: words.offsets[:-1][words.counts == length] for length in range(1, width)
    }
    starts_by_length[width] = np.flatnonzero(words.starts_window(width))
    rows = words.rows[np.concatenate(list(starts_by_length.values()))]
    hashes = np.concatenate(
        [
            words.window_hashes(starts, length)
            for length, starts in starts_by_length.items()
        ]
    )
    mask = distinct_mask(salt_hashes_by_row(rows, hashes))
    return rows[mask], hashes[mask]


def _fingerprint_texts(width: int, texts: pa.Array) -> dict[str, np.ndarray]:
    """Return the size and a 128-bit fingerprint of each text's shingle set."""
    rows, hashes = _hash_shingles(width, texts)
    columns = {"size": np.bincount(rows, minlength=len(texts))}
    for name, values in (("print1", hashes), ("print2", mix64(hashes))):
        columns[name] = np.zeros(len(texts), np.int64)
        np.add.at(columns[name], rows, values.view(np.int64))
    return columns


def _shingle_keys(width: int, batch: pa.RecordBatch) -> HashedKeys:
    rows, hashes = _hash_shingles(width, batch["text"])
    return HashedKeys(rows, hashes, hashes)


def _build_candidate_sets(
    texts: DataFrame, nodes: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the distinct sets that could match: `node`, `size`, shared `shingles` and their frequencies (`holders`).

    Only shared shingles can be in an intersection, so their fraction of the set must be at least `threshold`.
    """
    can_match = (
        F.size("shingles").cast("long") * threshold.denominator
        >= F.col("size") * threshold.numerator
    )
    shared_shingles = find_shared_keys(
        texts, partial(_shingle_keys, width), estimate_bucket_count(texts)
    ).toDF("node", "shingles")
    candidates = materialize_and_cleanup(
        shared_shingles.join(nodes.select("node", "size"), "node").filter(can_match)
    )

    node_shingles = candidates.select(
        "node", "size", F.explode("shingles").alias("shingle")
    )
    doc_freqs = (
        node_shingles.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    sets = materialize_and_cleanup(
        lookup(node_shingles, doc_freqs, "shingle")
        .repartition("node")
        .groupBy("node", "size")
        .agg(
            F.collect_list("shingle").alias("shingles"),
            F.collect_list("holders").alias("holders"),
        )
        .filter(can_match)
    )
    release(candidates)
    return sets


def _explode_signatures(sets: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return one row per set and `signature`, with counts of its `shared` shingles and the `frequent` ones among them.

    Each rare shingle sets one bit in the 64-bit `rare_bits` mask, so sets with disjoint masks share no rare shingle.
    """

    @F.arrow_udf("array<long>")
    def signatures_udf(
        sizes: pa.Array, shingles: pa.Array, doc_freqs: pa.Array
    ) -> pa.Array:
        (lengths, hashes), (_, counts) = flatten_lists(shingles), flatten_lists(
            doc_freqs
        )
        signatures = [
            scheme.signatures(size, hashes[start:end], counts[start:end])
            for size, (start, end) in zip(
                sizes.to_pylist(),
                itertools.pairwise(lengths_to_offsets(lengths)),
                strict=True,
            )
        ]
        return to_list_array(
            np.array([len(row) for row in signatures]), np.concatenate(signatures)
        )

    bits_sql = f"zip_with(shingles, holders, (one, n) -> IF(n > {MAX_RARE_DOC_FREQUENCY}, 0L, shiftleft(1L, int(one & 63))))"
    set_stats = sets.withColumns(
        {
            "shared": F.size("shingles").cast("long"),
            "frequent": F.size(
                F.filter("holders", lambda count: count > MAX_RARE_DOC_FREQUENCY)
            ).cast("long"),
            "rare_bits": F.expr(
                f"aggregate({bits_sql}, 0L, (so_far, bit) -> so_far | bit)"
            ),
        }
    )
    return set_stats.select(
        *_MEMBER_COLUMNS,
        F.explode(signatures_udf("size", "shingles", "holders")).alias("signature"),
    )


def _link_similar_sets(
    sets: DataFrame, scheme: PartEnum
) -> tuple[DataFrame, DataFrame]:
    """Return the verified edges and the `component` of each connected `node`.

    Each iteration compares a few members (probes) of every signature with its members in other components, then
    removes the probes. A signature is resolved once its remaining members are all connected. Probes come from the
    smallest components, so a large near-duplicate cluster is never compared with itself once a probe has connected it.
    """
    edges = sets.selectExpr("node AS first", "node AS second", "1D AS jaccard").limit(0)
    components = sets.selectExpr("node", "node AS component").limit(0)
    members = previous = materialize_and_cleanup(_explode_signatures(sets, scheme))
    for iteration in itertools.count():
        probed_members = materialize_and_cleanup(
            _with_probes(
                members,
                components,
                scheme.threshold,
                min(PROBE_GROWTH**iteration, MAX_PROBES),
            )
        )
        release(previous)
        if probed_members.isEmpty():
            break
        new_edges = materialize_and_cleanup(
            _verify_pairs(
                _generate_candidate_pairs(probed_members, scheme.threshold),
                sets,
                scheme.threshold,
            )
        )
        if not new_edges.isEmpty():
            edges = edges.unionByName(new_edges)
            old_components = components
            components = find_connected_components(
                components_to_edges(components).union(new_edges.drop("jaccard"))
            )
            release(old_components)
        members = probed_members.filter("NOT array_contains(probes.node, node)").select(
            members.columns
        )
        previous = probed_members
    return edges, components


def _with_probes(
    members: DataFrame, components: DataFrame, threshold: Fraction, count: int
) -> DataFrame:
    """Return the members of unresolved signatures with their `component` and up to `count` `probes` to compare with.

    Probes are chosen from outside the signature's largest component where possible. A member is pruned if it has
    too few shared shingles to match even the smallest set with that signature.
    """
    component_sizes = components.groupBy("component").agg(F.count("*").alias("weight"))
    member_components = lookup(
        members, lookup(components, component_sizes, "component"), "node", "left"
    ).withColumns(
        {
            "component": F.coalesce("component", "node"),
            "weight": F.coalesce("weight", F.lit(1)),
        }
    )
    signature_stats = member_components.groupBy("signature").agg(
        F.min("size").alias("smallest"),
        F.max_by("component", F.shiftleft("weight", 32) + F.hash("component")).alias(
            "heaviest"
        ),
        (F.min("component") != F.max("component")).alias("is_mixed"),
    )
    # Break ties on component size by the fewest rare or unique shingles: that set is most likely to match the rest.
    sort_keys = ["weight", F.col("size") - F.col("frequent"), "size", "node"]
    probe_candidates = top_per_group(
        member_components, ["signature"], sort_keys, count
    ).groupBy("signature")
    unresolved = (
        probe_candidates.agg(
            F.collect_list(F.struct(*_MEMBER_COLUMNS, "component")).alias("lightest")
        )
        .join(signature_stats.filter("is_mixed"), "signature")
        .withColumn(
            "outsiders",
            F.expr("filter(lightest, probe -> probe.component != heaviest)"),
        )
        .selectExpr(
            "signature",
            "smallest",
            "IF(size(outsiders) > 0, outsiders, lightest) AS probes",
        )
    )
    probed_members = lookup(member_components.drop("weight"), unresolved, "signature")
    return probed_members.filter(
        _meets_threshold(threshold, F.col("shared"), F.expr("size + smallest"))
    ).drop("smallest")


def _generate_candidate_pairs(
    probed_members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the member-probe pairs from different components whose overlap upper bound meets the threshold."""

    def is_candidate(probe: Column) -> Column:
        no_rare_overlap = F.col("rare_bits").bitwiseAND(probe.rare_bits) == 0
        max_overlap = F.when(
            no_rare_overlap, F.least("frequent", probe.frequent)
        ).otherwise(F.least("shared", probe.shared))
        return (F.col("component") != probe.component) & _meets_threshold(
            threshold, max_overlap, F.col("size") + probe.size
        )

    return (
        probed_members.select(
            "node", F.explode(F.filter("probes", is_candidate)).alias("probe")
        )
        .select(
            F.least("node", "probe.node").alias("first"),
            F.greatest("node", "probe.node").alias("second"),
        )
        .distinct()
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    for side in ("first", "second"):
        pairs = lookup(
            pairs,
            sets.selectExpr(
                f"node AS {side}", f"size AS {side}_size", f"shingles AS {side}_set"
            ),
            side,
        )
    return (
        pairs.withColumn(
            "common", F.size(F.array_intersect("first_set", "second_set")).cast("long")
        )
        .filter(
            _meets_threshold(
                threshold, F.col("common"), F.expr("first_size + second_size")
            )
        )
        .selectExpr(
            "first", "second", "common / (first_size + second_size - common) AS jaccard"
        )
    )


def _meets_threshold(threshold: Fraction, overlap: Column, size_sum: Column) -> Column:
    """Check whether two sets with this overlap and sum of sizes meet the Jaccard threshold, using exact integers."""
    numerator, denominator = threshold.as_integer_ratio()
    return overlap * (numerator + denominator) >= size_sum * numerator
