"""Document self-join on the Jaccard similarity of word shingles, with Bayesian candidate pruning.

1. Compute a MinHash signature for each document. Documents that match in any LSH band are candidates (see `buckets`).
2. Compare each candidate pair's signatures a few values at a time. Prune the pair as soon as the posterior
   probability that it reaches the threshold falls below the tolerance (Satuluri and Parthasarathy,
   "Bayesian locality sensitive hashing for fast similarity search", 2012).
3. Recompute shingles only for documents in the remaining pairs, and verify those pairs on their full shingle sets.

There are no false positives. With the default settings, the false negative rate is about 1 in 100,000 for a pair
exactly at the threshold, and about 1 in 100 million at similarity 0.85.
"""

from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length, struct

from siteledger.llm import buckets
from siteledger.llm.batches import (
    as_bytes,
    make_batch_udf,
    flatten_bytes,
    lengths_to_offsets,
    sanitize_text,
)
from siteledger.llm.prefilter import split_by_bloom_filter
from siteledger.llm.words import generate_hash_multipliers, hash_ngrams, hash_words
from siteledger.session import materialize_sized

# Signatures store the low 16 bits of each MinHash value. Collisions can only overestimate similarity.
_MINHASH_DTYPE = np.dtype("<u2")
_SHINGLE_BATCH_SIZE = 1024
_PASSTHROUGH_COLUMNS = [*buckets.TILE_COLUMNS, "node", "copies"]
_SKETCH_TYPE = pa.struct({"digest": pa.binary(), "code": pa.binary()})


@dataclass(frozen=True)
class JaccardSettings:
    """Similarity criteria and recall settings for near-duplicate detection."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    values_per_band: int = 5
    values_per_step: int = 32
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.values_per_band) < 1
        ):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and all counts positive."
            )

    @cached_property
    def word_weights(self) -> np.ndarray:
        """Multipliers that combine word hashes into a shingle hash."""
        return generate_hash_multipliers(self.shingle_words, "shingles")

    @cached_property
    def permutations(self) -> np.ndarray:
        """One odd 32-bit multiplier per signature value."""
        return generate_hash_multipliers(
            self.bands * self.values_per_band, "minhash"
        ).astype(np.uint32)[:, None]

    @cached_property
    def pruning_steps(self) -> list[tuple[slice, int]]:
        """The signature slice compared at each step, and the cumulative match count required to pass it."""
        num_hashes = len(self.permutations)
        starts = range(0, num_hashes, self.values_per_step)
        steps = [
            slice(start, min(start + self.values_per_step, num_hashes))
            for start in starts
        ]
        return [
            (step, min_required_matches(step.stop, self.threshold, self.tolerance))
            for step in steps
        ]


def min_required_matches(num_compared: int, threshold: float, tolerance: float) -> int:
    """Return the fewest matches out of `num_compared` for which P(similarity >= `threshold`) reaches `tolerance`.

    Under a uniform prior, m matches out of n give the similarity a Beta(m + 1, n - m + 1) posterior. Its mass above the
    threshold t equals the binomial probability of at most m successes in n + 1 trials with success probability t.
    """
    trials = num_compared + 1
    binomial_pmf = (
        comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(num_compared)
    )
    return sum(posterior < tolerance for posterior in accumulate(binomial_pmf))


def jaccard_clusters(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `class_id`, `n_links` and `kept` for each document.

    `n_links` counts the other rows whose `text` meets the similarity threshold, including identical texts and duplicate
    rows. Clusters are the connected components of these links. `class_id` is the lowest id in the cluster, and that
    document is marked `kept`. Words are compared without normalization. A text shorter than one shingle is treated as a
    single shingle, and a text that is null or has no words matches nothing. Null ids sort last. Other columns are
    ignored. Empty input produces empty output.
    """
    return _compute_clusters(documents, settings).select(
        col("key.id").alias("doc_id"),
        col("first.id").alias("class_id"),
        "n_links",
        (col("key") == col("first")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return one copy of each document that `jaccard_clusters` marks as `kept`, with all its columns."""
    clusters_df = materialize_sized(
        _compute_clusters(documents, settings)
        .filter("n_links > 0 OR digest IS NULL")
        .drop("digest")
    )
    keyed_df = documents.select(
        buckets.row_key("doc_id", "text").alias("key"), struct("*").alias("row")
    )
    candidates_df, unique_df = split_by_bloom_filter(keyed_df, clusters_df, "key")
    deduplicated_df = candidates_df.dropDuplicates(["key"]).join(
        clusters_df.filter(col("key") != col("first")), "key", "left_anti"
    )
    return unique_df.union(deduplicated_df).select("row.*")


def shingle_set(text: bytes, settings: JaccardSettings) -> np.ndarray:
    """Return the distinct 64-bit hashes of the text's shingles in ascending order."""
    word_hashes = hash_words(text)
    if not len(word_hashes):
        return word_hashes
    shingles = np.sort(
        hash_ngrams(word_hashes, settings.word_weights[: len(word_hashes)])
    )
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def filter_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    settings: JaccardSettings,
) -> np.ndarray:
    """Return the indices of the (`left`, `right`) row pairs that pass every pruning step."""
    remaining = np.arange(len(left))
    matches = np.zeros(len(left), np.int64)
    for step, min_matches in settings.pruning_steps:
        matches += (
            signatures[left[remaining], step] == signatures[right[remaining], step]
        ).sum(axis=1)
        remaining = remaining[matches >= min_matches]
        matches = matches[matches >= min_matches]
    return remaining


def _compute_clusters(documents: DataFrame, settings: JaccardSettings) -> DataFrame:
    texts_df = documents.select(
        buckets.row_key("doc_id", "text").alias("key"),
        sanitize_text("text").alias("text"),
    )
    sketch_udf = make_batch_udf(
        partial(_compute_sketches, settings=settings), "digest binary, code binary"
    )
    with_sketch_df = texts_df.select(
        "key", octet_length("text").alias("bytes"), sketch_udf("text").alias("sketch")
    )
    sketches_df = materialize_sized(
        with_sketch_df.select("key", "bytes", lit(0).alias("scope"), "sketch.*")
    )
    nodes_df = buckets.deduplicate_sketches(sketches_df)

    members_df = buckets.bucket_members(
        nodes_df, settings.bands, settings.values_per_band * _MINHASH_DTYPE.itemsize
    )
    keys_df = members_df.filter("is_first").select("key", "node", "copies", "crowd")
    candidates_df = (
        split_by_bloom_filter(texts_df, keys_df, "key")[0]
        .dropDuplicates(["key"])
        .join(keys_df, "key")
    )
    content = col("text").cast("binary").alias("content")
    contents_df = materialize_sized(
        candidates_df.select("node", "copies", "crowd", content)
    )
    cliques = buckets.find_cliques(contents_df, _JaccardBall(settings))

    tiles_df = buckets.deal_into_tiles(members_df, cliques)
    pruned_schema = tiles_df.select(
        *_PASSTHROUGH_COLUMNS, lit(None).cast("array<int>").alias("partners")
    ).schema
    pruned_df = materialize_sized(
        buckets.map_tiles(
            tiles_df, partial(_prune_candidates, settings=settings), pruned_schema
        )
    )
    with_content_df = pruned_df.join(contents_df.select("node", "content"), "node")
    link_counts_df = buckets.map_tiles(
        with_content_df,
        partial(_verify_candidates, settings=settings),
        buckets.LINK_COUNTS_SCHEMA,
    )
    return buckets.assign_components(sketches_df, nodes_df, link_counts_df, cliques)


@dataclass(frozen=True)
class _JaccardBall:
    """A ball under Jaccard distance (1 - similarity), centred on the shingles found in a majority of the texts."""

    settings: JaccardSettings

    def centre_of(self, contents: list[bytes]) -> bytes:
        all_shingles = np.concatenate(
            [shingle_set(text, self.settings) for text in contents]
        )
        shingles, doc_counts = np.unique(all_shingles, return_counts=True)
        return shingles[2 * doc_counts > len(contents)].tobytes()

    def holds(self, centre: bytes, content: bytes) -> bool:
        centre_shingles = np.frombuffer(centre, np.uint64)
        shingles = shingle_set(content, self.settings)
        overlap = len(np.intersect1d(centre_shingles, shingles, assume_unique=True))
        return (
            overlap / (len(centre_shingles) + len(shingles) - overlap)
            > (1 + self.settings.threshold) / 2 + 1e-12
        )


def _compute_sketches(texts: pa.Array, settings: JaccardSettings) -> pa.Array:
    def compute_sketch(text: bytes) -> tuple[bytes | None, bytes | None]:
        shingles = shingle_set(text, settings)
        if not len(shingles):
            return None, None
        hashes = (shingles >> 32).astype(np.uint32)
        batches = (
            hashes[start : start + _SHINGLE_BATCH_SIZE]
            for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE)
        )
        signature = np.minimum.reduce(
            [(settings.permutations * batch).min(axis=1) for batch in batches]
        )
        return (
            xxhash.xxh3_128_digest(shingles.tobytes()),
            signature.astype(_MINHASH_DTYPE).tobytes(),
        )

    return pa.array(map(compute_sketch, as_bytes(texts)), _SKETCH_TYPE)


def _prune_candidates(
    tile: pa.RecordBatch, settings: JaccardSettings
) -> pa.RecordBatch:
    """Return the rows in pairs that pass pruning. One row of each pair lists the other's index in `partners`."""
    left, right = buckets.candidate_pairs(tile, settings.bands)
    remaining = filter_candidate_pairs(
        flatten_bytes(tile["code"])[0].view(_MINHASH_DTYPE).reshape(len(tile), -1),
        left,
        right,
        settings,
    )
    left, right = left[remaining], right[remaining]
    partner_counts = np.bincount(left, minlength=len(tile))
    row_indices = np.flatnonzero(
        partner_counts + np.bincount(right, minlength=len(tile))
    )
    partners = pa.ListArray.from_arrays(
        lengths_to_offsets(partner_counts[row_indices]),
        row_indices.searchsorted(right).astype(np.int32),
    )
    return (
        tile.select(_PASSTHROUGH_COLUMNS)
        .take(row_indices)
        .append_column("partners", partners)
    )


def _verify_candidates(
    tile: pa.RecordBatch, settings: JaccardSettings
) -> pa.RecordBatch:
    shingle_sets = [shingle_set(text, settings) for text in as_bytes(tile["content"])]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    encoded = pa.array(np.concatenate(shingle_sets)).dictionary_encode()
    shingle_sets = np.split(encoded.indices.to_numpy(), np.cumsum(sizes)[:-1])

    in_current_set = np.zeros(len(encoded.dictionary), bool)
    overlaps = []
    for shingle_ids, partners in zip(
        shingle_sets, tile["partners"].to_numpy(zero_copy_only=False)
    ):
        if len(partners):
            in_current_set[shingle_ids] = True
            is_shared = in_current_set[
                np.concatenate([shingle_sets[partner] for partner in partners.tolist()])
            ]
            overlaps.append(
                np.add.reduceat(is_shared, lengths_to_offsets(sizes[partners])[:-1])
            )
            in_current_set[shingle_ids] = False

    left = tile["partners"].value_parent_indices().to_numpy()
    right = tile["partners"].flatten().to_numpy()
    overlap = np.concatenate(overlaps)
    is_link = overlap / (sizes[left] + sizes[right] - overlap) >= settings.threshold
    return buckets.count_links(tile, left[is_link], right[is_link])
