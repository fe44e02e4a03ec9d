"""Near-duplicate document clustering using MinHash LSH.

1. Sketch each text in a single pass. Texts with identical shingle sets are deduplicated to one representative.
2. Bucket the representatives by signature band. Each member is paired only with its bucket's hub,
   so a bucket of any size yields fewer candidate pairs than it has members.
3. Verify each candidate pair, first on the full signatures and then on the full shingle sets.
4. Compute connected components from the verified edges with the large-star/small-star algorithm.
5. A bucket that still spans several components may contain edges between non-hub members. An exact prefix
   filter generates the candidates for these edges, and steps 3 and 4 run once more on them.

No bucket is capped or expanded into all its pairs, so false negatives come only from banding or the
signature check. With the defaults, their rate is three in a million for pairs exactly at the threshold.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from gemtally.llm.frames import (
    used_salts,
    with_struct_fields,
    with_group_aggregates,
    join_salted_groups,
    with_salt,
)
from gemtally.llm.minhash import compute_signatures
from gemtally.llm.stars import star_components
from gemtally.llm.tasks import clean_text, map_chunks
from gemtally.llm.words import Lists, Words, to_struct_array
from gemtally.operators.joins import skew_join
from gemtally.storage import Workspace, materialize

# Maximum probability that the signature check rejects a pair at the similarity threshold.
_SIGNATURE_RISK = 1e-7
# Signatures store two bytes of each MinHash value.
_MINIMUM_TYPE = np.dtype("<u2")


@dataclass(frozen=True)
class Similarity:
    """LSH settings. Texts match if their ``shingle_words``-word shingle sets reach ``percent`` Jaccard similarity.

    A pair with similarity ``s`` shares a bucket with probability ``1 - (1 - s ** band_minima) ** bands``; use
    shorter or more bands for a lower ``percent``.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_minima: int = 5

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.bands, self.band_minima) < 1
        ):
            raise ValueError(f"{self} needs positive settings and at most 100 percent")

    @property
    def functions(self) -> int:
        return self.bands * self.band_minima

    @property
    def least_agreement(self) -> int:
        """Minimum number of equal MinHash values: a binomial quantile that true matches almost always reach."""
        n, p = self.functions, self.percent / 100
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= _SIGNATURE_RISK for cdf in accumulate(pmf))

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return 100 * overlap.cast("long") >= self.percent * (
            size.cast("long") + other_size - overlap
        )

    def shingle_sets(self, texts: pa.Array) -> Lists:
        return Words.between_spaces(texts).shingles(self.shingle_words).as_sets()


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's integer id, ``n_shingles``, ``component_id`` (the smallest id in its component) and ``kept``.

    Texts are split on ASCII whitespace, with A-Z lowercased; shingles are compared by 64-bit hashes.
    A text shorter than the shingle width yields one shingle. A null or blank text yields none and matches nothing.
    Texts are never truncated. Rows with a duplicate id each get an output row and share one component, built
    from the edges of all their texts. A row with a null id matches nothing, has a null component and is
    kept. Other columns are ignored, and empty input returns an empty result.
    """
    texts = docs.select(
        col(id_column).cast("long").alias("id"), clean_text(text_column).alias("text")
    )
    with Workspace(docs.sparkSession, "near-duplicates") as workspace:
        sketches = workspace.store(
            with_struct_fields(texts, _sketch(similarity)).drop("text")
        )
        valid_sketches = sketches.filter(col("id").isNotNull() & (col("size") > 0))
        representatives = valid_sketches.groupBy("fingerprint").agg(
            F.min("id"), F.first("signature")
        )
        representatives = workspace.store(
            representatives.toDF("fingerprint", "id", "signature")
        )
        known_edges = _duplicate_id_edges(valid_sketches, representatives)
        components = _find_components(
            representatives.drop("fingerprint"),
            known_edges,
            texts,
            similarity,
            workspace,
        )

        labelled = _with_component(
            valid_sketches.select("id", "fingerprint"), components
        )
        aggregates = {"of_original": F.min("component")}
        propagated = with_group_aggregates(
            workspace.store(labelled.distinct()), "fingerprint", "id", aggregates
        )
        component = coalesce("of_original", "id")
        component_by_id = propagated.groupBy("id").agg(
            F.min("of_original").alias("of_original")
        )
        result = sketches.join(component_by_id, "id", "left").select(
            col("id").alias(id_column),
            col("size").alias("n_shingles"),
            component.alias("component_id"),
            component.eqNullSafe(col("id")).alias("kept"),
        )
        return materialize(result, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each group, with all its columns. Rows with a null id are also kept."""
    retained_ids = (
        near_duplicate_groups(docs, similarity, id_column, text_column)
        .filter("kept")
        .select(id_column)
    )
    deduplicated = docs.join(retained_ids, id_column, "left_semi").dropDuplicates(
        [id_column]
    )
    return docs.filter(col(id_column).isNull()).unionByName(deduplicated)


def _sketch(similarity: Similarity) -> Column:
    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingle_sets = similarity.shingle_sets(texts)
        has_shingles = shingle_sets.sizes > 0
        signatures = np.zeros((len(shingle_sets), similarity.functions), _MINIMUM_TYPE)
        # The high bits of a MinHash value are nearly all zero, so the signature uses the middle bits.
        signatures[has_shingles] = compute_signatures(
            shingle_sets.values,
            shingle_sets.bounds[:-1][has_shingles],
            similarity.functions,
        ) >> np.uint64(20)
        return to_struct_array(
            size=shingle_sets.sizes,
            fingerprint=[
                xxhash.xxh3_128_digest(shingle_sets[i].tobytes())
                for i in range(len(shingle_sets))
            ],
            signature=[signature.tobytes() for signature in signatures],
        )

    return map_chunks(
        col("text"),
        compute_sketches,
        "size bigint, fingerprint binary, signature binary",
    )


def _duplicate_id_edges(sketches: DataFrame, representatives: DataFrame) -> DataFrame:
    """Return edges from each id that has several distinct texts to the representative of each text."""
    digest = xxhash64("fingerprint")
    duplicate_ids = (
        sketches.groupBy("id")
        .agg((F.min(digest) != F.max(digest)).alias("differs"))
        .filter("differs")
    )
    fingerprints = (
        sketches.join(duplicate_ids, "id", "left_semi")
        .select("fingerprint", col("id").alias("a"))
        .distinct()
    )
    return fingerprints.join(representatives, "fingerprint").select(
        "a", col("id").alias("b")
    )


def _find_components(
    representatives: DataFrame,
    known_edges: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    workspace: Workspace,
) -> DataFrame:
    """Return ``id`` and ``component`` for every representative connected, directly or transitively, to a smaller id."""
    members = workspace.store(_shared_buckets(representatives, similarity))
    shingles = map_chunks(
        col("text"),
        lambda chunk: similarity.shingle_sets(chunk).to_arrow(),
        "array<bigint>",
    )
    candidate_texts = texts.join(members.select("id"), "id", "left_semi").withColumn(
        "digest", xxhash64("text")
    )
    shingle_sets = workspace.store(
        candidate_texts.dropDuplicates(["id", "digest"]).select(
            "id", shingles.alias("shingles")
        )
    )

    edges = _verify_pairs(
        _hub_candidate_pairs(members),
        representatives,
        shingle_sets,
        similarity,
        workspace,
    )
    components = star_components(edges.unionByName(known_edges), workspace)

    unresolved = _unresolved_bucket_members(members, components, workspace)
    prefixes = workspace.store(
        _prefix_shingles(
            workspace.store(shingle_sets.join(unresolved, "id")), similarity
        )
    )
    cross_edges = _verify_pairs(
        _cross_component_candidates(prefixes, similarity, workspace),
        representatives,
        shingle_sets,
        similarity,
        workspace,
    )
    merges = star_components(
        cross_edges.select("component_a", "component_b").toDF("a", "b"), workspace
    )
    merged = skew_join(
        components,
        merges.toDF("component", "merged"),
        ["component"],
        right_is_unique=True,
    )
    return merged.select(
        "id", coalesce("merged", "component").alias("component")
    ).unionByName(merges)


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )


def _slice_signature(signature: str, first: Column, count: int) -> Column:
    return substring(
        signature, first * _MINIMUM_TYPE.itemsize + 1, count * _MINIMUM_TYPE.itemsize
    )


def _shared_buckets(representatives: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the members of all non-singleton buckets, each with its total ``collisions`` across buckets."""
    band = col("band")
    bucket = xxhash64(
        band,
        _slice_signature(
            "signature", band * similarity.band_minima, similarity.band_minima
        ),
    )
    bands = representatives.withColumn(
        "band", explode(sequence(lit(0), lit(similarity.bands - 1)))
    )
    entries = bands.select(bucket.alias("bucket"), "id")
    members = col("members")
    shared = with_group_aggregates(
        entries, "bucket", "id", {"members": F.count("*")}, having=members > 1
    )
    return shared.withColumn(
        "collisions", F.sum(members - 1).over(Window.partitionBy("id"))
    )


def _hub_candidate_pairs(members: DataFrame) -> DataFrame:
    """Pair each member with its bucket's hub: the member with the most collisions, and so the most typical text."""
    with_hubs = with_group_aggregates(
        members, "bucket", "id", {"hub": F.max(struct("collisions", "id"))["id"]}
    )
    return with_hubs.filter(col("id") != col("hub")).select("hub", "id").toDF("a", "b")


def _verify_pairs(
    pairs: DataFrame,
    representatives: DataFrame,
    shingle_sets: DataFrame,
    similarity: Similarity,
    workspace: Workspace,
) -> DataFrame:
    """Filter ``pairs`` (``a``, ``b``) by signature agreement and then by exact Jaccard similarity."""

    def join_both_sides(candidates: DataFrame, values: DataFrame) -> DataFrame:
        with_a = skew_join(
            workspace.store(candidates),
            values.toDF("a", "of_a"),
            ["a"],
            "inner",
            right_is_unique=True,
        )
        return with_a.join(values.toDF("b", "of_b"), "b")

    positions = sequence(lit(0), lit(similarity.functions - 1))
    agreement = F.size(
        F.filter(
            positions,
            lambda i: _slice_signature("of_a", i, 1) == _slice_signature("of_b", i, 1),
        )
    )
    with_signatures = join_both_sides(pairs.distinct(), representatives)
    signature_matches = with_signatures.filter(
        agreement >= similarity.least_agreement
    ).select(*pairs.columns)
    is_match = similarity.is_reached(
        F.size(array_intersect("of_a", "of_b")), F.size("of_a"), F.size("of_b")
    )
    return (
        join_both_sides(signature_matches, shingle_sets)
        .filter(is_match)
        .select(*pairs.columns)
    )


def _unresolved_bucket_members(
    members: DataFrame, components: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the members of buckets that contain an unverified pair and span multiple components."""
    labelled = workspace.store(
        _with_component(
            members.filter(col("members") > 2).select("bucket", "id"), components
        )
    )
    aggregates = {"is_split": F.min("component") != F.max("component")}
    unresolved = with_group_aggregates(
        labelled, "bucket", "id", aggregates, having=col("is_split")
    )
    return unresolved.select("id", "component").distinct()


def _prefix_shingles(shingle_sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each set's prefix: the shingles that could be the rarest one it shares with a match in another component.

    ``room`` counts that shingle and all more frequent ones in the set, so it is an upper bound on the overlap.
    Shingles found in only one component are excluded, so an already complete duplicate group produces no rows.
    """
    entries = shingle_sets.select(
        "id",
        "component",
        F.size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    aggregates = {
        "holders": F.count("*"),
        "is_shared": F.min("component") != F.max("component"),
    }
    shared = with_group_aggregates(
        entries, "shingle", "id", aggregates, having=col("is_shared")
    )
    by_frequency_desc = sort_array(
        collect_list(struct("holders", "shingle")), asc=False
    )["shingle"]
    ranked = shared.groupBy("id", "component", "size").agg(
        by_frequency_desc.alias("shingles")
    )
    overlap_bounds = ranked.select(
        "id", "component", "size", posexplode("shingles").alias("room", "shingle")
    )
    overlap_bounds = overlap_bounds.withColumn("room", col("room") + 1)
    return overlap_bounds.filter(
        similarity.is_reached(col("room"), col("size"), col("room"))
    )


def _cross_component_candidates(
    prefixes: DataFrame, similarity: Similarity, workspace: Workspace
) -> DataFrame:
    """Return cross-component pairs that share a prefix shingle and whose overlap bound meets the threshold.

    Each shingle's largest component is excluded from the probe side, so its members are not paired with each other.
    """
    salted = with_salt(prefixes, "id")
    count = F.count("*").alias("count")
    component_stats = salted.groupBy("shingle", "component").agg(
        used_salts(), count, F.min("size").alias("least")
    )
    largest = F.max(struct("count", "component"))["component"].alias("largest")
    shingle_stats = component_stats.groupBy("shingle").agg(
        used_salts(), largest, count, F.min("least").alias("least")
    )
    shared_prefixes = join_salted_groups(
        salted, shingle_stats.filter(col("count") > 1), "shingle"
    )
    candidates = workspace.store(
        shared_prefixes.filter(
            similarity.is_reached(col("room"), col("size"), col("least"))
        )
    )

    def alias_join_side(rows: DataFrame, side: str) -> DataFrame:
        renamed = (
            col(column).alias(f"{column}_{side}")
            for column in ("component", "size", "room")
        )
        return rows.select("shingle", col("id").alias(side), *renamed)

    probes = candidates.filter(col("component") != col("largest"))
    pairs = skew_join(
        alias_join_side(probes, "a"),
        alias_join_side(candidates, "b"),
        ["shingle"],
        "inner",
    )
    can_meet_threshold = similarity.is_reached(
        least("room_a", "room_b"), col("size_a"), col("size_b")
    )
    is_candidate = (col("component_a") != col("component_b")) & can_meet_threshold
    return pairs.filter(is_candidate).select("a", "b", "component_a", "component_b")
