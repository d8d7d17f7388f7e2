"""Passage-level deduplication: remove passages found in an earlier document, using seed-and-extend matching.

1. Winnow. In every window of `least_words` words, select the n-gram of `anchor_words` words with the lowest hash as
   the anchor (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Identical windows select the same anchor, so no
   duplicate is missed even though only about a quarter of all positions are anchors.
2. Seed. Join documents on their anchors. An anchor shared by several documents becomes a seed in each of them.
3. Extend. Shuffle the seeds again, now with their context words. Extend each one left and right for as long as it
   matches the same anchor's context in an earlier document, and keep it if it reaches `least_words`.
4. Remove. Merge each document's overlapping matches into maximal spans and remove them from its text.

Records are shuffled to buckets, each identified by an `address`. A hot anchor, one with more than `CROWD` occurrences
as in boilerplate, would need too many comparisons in one bucket. It is first expanded to each full window that
selected it, and those windows are shuffled instead, since they only need comparing with the earliest document. Each
batch resolves the excess occurrences of a hot anchor or window map-side and sends only a few to its bucket. Rows with
a null or heavily duplicated id are salted across all buckets.

There are too many anchors for one row each, so they are packed into messages: one row per batch and bucket. With very
many buckets, a message would hold just one record. In that case, records are first shuffled to one of a few thousand
intermediate buckets (hubs), which resolves the excess of many batches at once and repacks the records into full
messages for its destination buckets.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from siteledger.llm.batches import (
    as_bytes,
    binary_array,
    flatten_bytes,
    group_by_field,
    limit_arrow_batches,
    run_offsets,
)
from siteledger.llm.prefilter import split_by_bloom_filter
from siteledger.llm.words import generate_hash_multipliers, hash_ngrams, hash_words
from siteledger.session import materialize, materialize_sized, get_shuffle_partitions

CROWD = 8

# Target text size per bucket, which bounds how much a task holds in memory at once.
BYTES_PER_ADDRESS = 2**22
_ROW_OVERHEAD_BYTES = 32

# Above this many buckets, messages are routed through hubs.
MOST_DIRECT_ADDRESSES = 2**14

_MESSAGE_SCHEMA = "kind byte, address int, records binary"
_ANCHORS, _SEEDS, _SURROUNDED_SEEDS, _WINDOWS, _MATCHES = range(5)

# `key` is half of the anchor hash; the other half determines the address. A collision only adds a harmless false seed.
_ANCHOR_DTYPE = np.dtype([("key", "<u4"), ("owner", "<i8"), ("position", "<i4")])
_SEED_DTYPE = np.dtype([("owner", "<i8"), ("position", "<i4"), ("is_crowded", "?")])
_MATCH_DTYPE = np.dtype([("text", "<i4"), ("start", "<i4"), ("words", "<i4")])

_REPEATS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_ADDED_COLUMNS = {
    "n_words": "long",
    "n_removed": "long",
    "repeats": "array<struct<start: long, end: long>>",
}


def remove_repeats(
    documents: DataFrame,
    least_words: int = 13,
    anchor_words: int = 7,
    before_cut: Callable[[bytes], bytes] = bytes,
) -> DataFrame:
    """Remove from `text` every span of `least_words` or more words that occurs in a document with a lower `doc_id`.

    Adds `n_words` (before removal), `n_removed`, and `repeats`: the maximal removed spans, as zero-based, end-exclusive
    word offsets. Duplicates are detected on the original input, and words are compared by hash without normalization.
    The remaining text keeps its whitespace. Repeats within a document or between rows with the same id, including
    duplicate rows, are not removed. Null ids sort last. Null text stays null and has zero words. Existing columns with
    the three added names are replaced, and all others are preserved. Empty input produces empty output.

    `before_cut` is called on the full text of each affected document before its spans are removed. It may rewrite
    words, but must preserve the word count.
    """
    if not 1 <= anchor_words <= least_words:
        raise ValueError(
            "An anchor must have between one word and as many as the shortest repeat."
        )
    limit_arrow_batches(documents.sparkSession)
    docs_df, num_buckets = assign_addresses(documents.drop(*_ADDED_COLUMNS))
    num_hubs = (
        _next_prime(math.isqrt(num_buckets))
        if num_buckets > MOST_DIRECT_ADDRESSES
        else 0
    )
    search = _RepeatSearch(least_words, anchor_words, num_buckets, num_hubs, CROWD)

    # Both stages that need the text reuse the same shuffle.
    grouped_docs = group_by_address(docs_df)
    anchors_df = docs_df.select("owner", "text").mapInArrow(
        search.winnow, _MESSAGE_SCHEMA
    )
    grouped_anchors = group_by_address(search.delivered(anchors_df), "kind")
    seeds_df = grouped_anchors.applyInArrow(
        lambda messages: search.seed(messages), _MESSAGE_SCHEMA
    )
    docs_with_seeds = grouped_docs.cogroup(group_by_address(search.delivered(seeds_df)))
    context_df = docs_with_seeds.applyInArrow(
        lambda docs, messages: search.surround(docs, messages), _MESSAGE_SCHEMA
    )
    grouped_context = group_by_address(search.delivered(context_df), "kind")
    matches_df = grouped_context.applyInArrow(
        lambda messages: search.extend(messages), _MESSAGE_SCHEMA
    )
    schema_df = docs_df.select(
        "row",
        "text",
        *(lit(None).cast(dtype).alias(name) for name, dtype in _ADDED_COLUMNS.items()),
    )
    docs_with_matches = grouped_docs.cogroup(
        group_by_address(search.delivered(matches_df))
    )
    deduped_df = docs_with_matches.applyInArrow(
        lambda docs, messages: _remove_matched_spans(docs, messages, before_cut),
        schema_df.schema,
    )

    def restore_column(name: str) -> Column:
        return (
            col("text").cast("string") if name == "text" else col("row")[name]
        ).alias(name)

    return deduped_df.select(
        *map(restore_column, documents.drop(*_ADDED_COLUMNS).columns), *_ADDED_COLUMNS
    )


def assign_addresses(documents: DataFrame) -> tuple[DataFrame, int]:
    """Assign each document to a bucket, and return the resulting DataFrame and the number of buckets.

    The columns are `doc` (sort key), `text`, `row` (all other input columns), `owner` and `address` (bucket id).
    `owner` is the key that routes seeds back to a row. It is the document id, unless that id's rows would overflow a
    bucket. Those rows each get a salted key, which is materialized so that it is stable across reads.
    """
    docs_df = documents.select(
        coalesce(col("doc_id").cast("long"), lit(2**63 - 1)).alias("doc"),
        col("text").cast("binary"),
        struct("*").dropFields("text").alias("row"),
    )
    row_bytes = zeroifnull(octet_length("text")).cast("long") + _ROW_OVERHEAD_BYTES
    id_stats_df = docs_df.groupBy("doc").agg(
        F.count("*").alias("rows"), F.sum(row_bytes).alias("bytes")
    )
    is_hot = (col("rows") > 1) & (col("bytes") > BYTES_PER_ADDRESS)
    corpus_bytes, num_hot_ids = id_stats_df.select(
        zeroifnull(F.sum("bytes")), count_if(is_hot)
    ).first()
    num_buckets = _next_prime(
        max(get_shuffle_partitions(documents), corpus_bytes // BYTES_PER_ADDRESS)
    )

    keyed_df = docs_df.withColumn("owner", col("doc"))
    if num_hot_ids:
        hot_df, remaining_df = split_by_bloom_filter(
            keyed_df, materialize_sized(id_stats_df.filter(is_hot)), "doc"
        )
        salted_df = hot_df.withColumn(
            "owner", xxhash64("doc", monotonically_increasing_id())
        )
        keyed_df = remaining_df.unionByName(materialize(salted_df))
    return (
        keyed_df.withColumn("address", pmod("owner", num_buckets).cast("int")),
        num_buckets,
    )


def group_by_address(df: DataFrame, *keys: str) -> GroupedData:
    """Group by `address` and any additional keys, assigning buckets to partitions round-robin.

    With about one bucket per task, hash partitioning would leave a third of the tasks idle and give others five.
    """
    return df.repartitionById(get_shuffle_partitions(df), "address").groupBy(
        "address", *keys
    )


@dataclass(frozen=True)
class _RepeatSearch:
    """Executor-side stages of the search. A document's bucket (`home`) is its `owner` modulo `addresses`."""

    least_words: int
    anchor_words: int
    addresses: int
    hubs: int
    crowd: int

    def delivered(self, messages_df: DataFrame) -> DataFrame:
        """Return a stage's messages keyed by their final address, routing them through the hubs if enabled."""
        if not self.hubs:
            return messages_df
        rebalanced_df = messages_df.hint(
            "rebalance", "kind", "address"
        ).sortWithinPartitions("kind", "address")
        return rebalanced_df.mapInArrow(self.forward, _MESSAGE_SCHEMA)

    def forward(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        direct_search = replace(self, hubs=0)
        for batch in batches:
            for start, end in pairwise(run_offsets(batch["kind"].to_numpy())):
                kind = batch["kind"][start].as_py()
                addressed = _unpack_messages(
                    batch[start:end], _addressed_dtype(self._layouts[kind])
                )
                yield from direct_search._settled_and_sent(
                    kind, addressed["address"], addressed["record"]
                )

    def winnow(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors_per_doc = [
                self._anchors(hash_words(text or b""))
                for text in as_bytes(batch["text"])
            ]
            hashes, positions = map(np.concatenate, zip(*anchors_per_doc))
            owners = np.repeat(
                batch["owner"].to_numpy(),
                [len(doc_hashes) for doc_hashes, _ in anchors_per_doc],
            )
            anchors = _build_records(
                _ANCHOR_DTYPE,
                key=hashes.astype(np.uint32),
                owner=owners,
                position=positions,
            )
            yield from self._settled_and_sent(
                _ANCHORS, (hashes >> 32) % self.addresses, anchors
            )

    def seed(self, messages: pa.Table) -> pa.Table:
        if messages["kind"][0].as_py() == _SEEDS:
            return self._passed_on(messages)
        anchors = _unpack_messages(messages, _ANCHOR_DTYPE)
        anchors = anchors[np.argsort(anchors["key"])]
        offsets = run_offsets(anchors["key"])
        starts, sizes = offsets[:-1], np.diff(offsets)
        is_shared = np.minimum.reduceat(anchors["owner"], starts) < np.maximum.reduceat(
            anchors["owner"], starts
        )
        is_hot = np.repeat(sizes > self.crowd, sizes)
        is_seed = np.repeat(is_shared, sizes) | is_hot
        return pa.table(self._seeds_sent_home(anchors[is_seed], is_hot[is_seed]))

    def surround(self, docs: pa.Table, messages: pa.Table) -> pa.Table:
        seeds_by_owner = dict(
            group_by_field(_unpack_messages(messages, _SEED_DTYPE), "owner")
        )
        doc_keys = _extract_documents(docs)
        # Duplicate rows have identical seeds, so any one of their owners is enough.
        owner_by_doc = dict(zip(doc_keys, docs["owner"].to_pylist()))
        results = []
        for (doc_id, text), doc_index in _index_documents(doc_keys).items():
            if (owner := owner_by_doc[doc_id, text]) in seeds_by_owner:
                location = {
                    "doc": doc_id,
                    "home": owner % self.addresses,
                    "text": doc_index,
                }
                results.append(
                    self._surrounded(location, hash_words(text), seeds_by_owner[owner])
                )
        if not results:
            return messages.slice(0, 0)
        seeds, windows, window_addresses = map(np.concatenate, zip(*results))
        seed_messages = self._sent(
            _SURROUNDED_SEEDS, seeds["key"] % self.addresses, seeds
        )
        return pa.Table.from_batches(
            [
                seed_messages,
                *self._settled_and_sent(_WINDOWS, window_addresses, windows),
            ]
        )

    def extend(self, messages: pa.Table) -> pa.Table:
        kind = messages["kind"][0].as_py()
        if kind == _MATCHES:
            return self._passed_on(messages)
        _, matches = self._matches_sent_home(
            _unpack_messages(messages, self._layouts[kind])
        )
        return pa.table(matches)

    @cached_property
    def _weights(self) -> dict[str, np.ndarray]:
        lengths = {
            "anchors": self.anchor_words,
            "windows": self.least_words,
            "addresses": self.least_words,
        }
        return {
            purpose: generate_hash_multipliers(length, purpose)
            for purpose, length in lengths.items()
        }

    @cached_property
    def _layouts(self) -> dict[int, np.dtype]:
        """Record dtype per message kind. Occurrences carry enough context on each side to reach `least_words`."""
        base_fields = [
            ("key", "<u8"),
            ("doc", "<i8"),
            ("home", "<i4"),
            ("text", "<i4"),
            ("position", "<i4"),
        ]
        context_sizes = {
            _SURROUNDED_SEEDS: self.least_words - self.anchor_words,
            _WINDOWS: 0,
        }
        dtypes = {
            kind: np.dtype([*base_fields, ("sides", "<u4", (2, size))])
            for kind, size in context_sizes.items()
        }
        return {
            _ANCHORS: _ANCHOR_DTYPE,
            _SEEDS: _SEED_DTYPE,
            _MATCHES: _MATCH_DTYPE,
            **dtypes,
        }

    def _choices(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram hash at every position, and the anchor position selected for each window."""
        hashes = hash_ngrams(words, self._weights["anchors"])
        if len(words) < self.least_words:
            return hashes, np.zeros(0, np.int64)
        min_hash_offsets = sliding_window_view(
            hashes, self.least_words - self.anchor_words + 1
        ).argmin(axis=1)
        return hashes, min_hash_offsets + np.arange(len(min_hash_offsets))

    def _anchors(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes, window_anchors = self._choices(words)
        positions = window_anchors[run_offsets(window_anchors)[:-1]]
        return hashes[positions], positions

    def _surrounded(
        self, place: dict[str, int], words: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return a document's regular seeds with context, its hot seeds' windows, and those windows' addresses."""
        hashes, window_anchors = self._choices(words)
        positions = np.intersect1d(
            seeds["position"][~seeds["is_crowded"]], window_anchors
        )
        offsets = np.arange(self.least_words - self.anchor_words)
        # Zero is a sentinel for the text boundary and never matches.
        padded = np.pad((words >> 32).astype(np.uint32) | 1, 1)
        context = padded.take(
            positions[:, None, None] + [-offsets, self.anchor_words + 1 + offsets],
            mode="clip",
        )
        dtypes = self._layouts
        regular_seeds = _build_records(
            dtypes[_SURROUNDED_SEEDS],
            key=hashes[positions],
            position=positions,
            sides=context,
            **place,
        )

        starts = np.flatnonzero(
            np.isin(window_anchors, seeds["position"][seeds["is_crowded"]])
        )
        keys, addresses = (
            hash_ngrams(words, self._weights[purpose])[starts]
            for purpose in ("windows", "addresses")
        )
        return (
            regular_seeds,
            _build_records(dtypes[_WINDOWS], key=keys, position=starts, **place),
            addresses % self.addresses,
        )

    def _settled_and_sent(
        self, kind: int, addresses: np.ndarray, records: np.ndarray
    ) -> list[pa.RecordBatch]:
        """Pack records into messages, resolving excess anchors to seeds and excess windows to matches map-side."""
        if kind == _ANCHORS:
            keys = addresses.astype(np.uint64) << 32 | records["key"]
            is_resolved = _ranks(keys, np.argsort(keys, kind="stable")) > self.crowd
            resolved_messages = self._seeds_sent_home(records[is_resolved], True)
        elif kind == _WINDOWS:
            is_resolved, resolved_messages = self._matches_sent_home(records)
        else:
            return [self._sent(kind, addresses, records)]
        return [
            self._sent(kind, addresses[~is_resolved], records[~is_resolved]),
            resolved_messages,
        ]

    def _sent(
        self, kind: int, addresses: np.ndarray, records: np.ndarray
    ) -> pa.RecordBatch:
        if not self.hubs:
            return _pack_messages(kind, addresses, records)
        addressed = _build_records(
            _addressed_dtype(records.dtype), address=addresses, record=records
        )
        return _pack_messages(kind, addresses % self.hubs, addressed)

    def _passed_on(self, messages: pa.Table) -> pa.Table:
        kind = messages["kind"][0].as_py()
        address = messages["address"][0].as_py()
        records = _unpack_messages(messages, self._layouts[kind])
        return pa.table(self._sent(kind, np.full(len(records), address), records))

    def _seeds_sent_home(
        self, anchors: np.ndarray, is_crowded: np.ndarray | bool
    ) -> pa.RecordBatch:
        seeds = _build_records(
            _SEED_DTYPE,
            owner=anchors["owner"],
            position=anchors["position"],
            is_crowded=is_crowded,
        )
        return self._sent(_SEEDS, seeds["owner"] % self.addresses, seeds)

    def _matches_sent_home(
        self, occurrences: np.ndarray
    ) -> tuple[np.ndarray, pa.RecordBatch]:
        """Return a mask of the occurrences that extend to a full match, and the messages for those matches."""
        is_duplicate, extensions = _extend_matches(occurrences)
        duplicates, (left, right) = (
            occurrences[is_duplicate],
            extensions[is_duplicate].T,
        )
        lengths = left + self.least_words - occurrences["sides"].shape[2] + right
        matches = _build_records(
            _MATCH_DTYPE,
            text=duplicates["text"],
            start=duplicates["position"] - left,
            words=lengths,
        )
        return is_duplicate, self._sent(_MATCHES, duplicates["home"], matches)


def _extend_matches(occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flag occurrences with a long enough match in an earlier document, and return left and right extension lengths."""
    doc_ids = occurrences["doc"]
    context = occurrences["sides"]
    min_extension = context.shape[2]
    order = np.lexsort((doc_ids, occurrences["key"]))
    ranks = _ranks(occurrences["key"], order)[order]
    is_duplicate = np.zeros(len(order), bool)
    extensions = np.zeros((len(order), 2), np.int64)
    # A full window needs no extension, so comparing it with its earliest occurrence is enough.
    for rank in range(ranks.max(initial=0) if min_extension else 1):
        candidates = np.flatnonzero(ranks > rank)
        later = order[candidates]
        earlier = order[candidates - ranks[candidates] + rank]
        is_equal = (context[later] == context[earlier]) & (context[later] != 0)
        match_lengths = np.logical_and.accumulate(is_equal, axis=2).sum(axis=2)
        is_match = (doc_ids[earlier] < doc_ids[later]) & (
            match_lengths.sum(axis=1) >= min_extension
        )
        is_duplicate[later[is_match]] = True
        extensions[later[is_match]] = np.maximum(
            extensions[later[is_match]], match_lengths[is_match]
        )
    return is_duplicate, extensions


def _remove_matched_spans(
    docs: pa.Table, messages: pa.Table, before_cut: Callable[[bytes], bytes]
) -> pa.Table:
    matches_by_doc = dict(
        group_by_field(_unpack_messages(messages, _MATCH_DTYPE), "text")
    )
    doc_indices = _index_documents(_extract_documents(docs))
    rows = []
    for doc_id, text in zip(docs["doc"].to_pylist(), as_bytes(docs["text"])):
        num_words = len((text or b"").split())
        matches = matches_by_doc.get(doc_indices[doc_id, text or b""])
        spans = [] if matches is None else _merge_match_spans(matches, num_words)
        deduped_text = _remove_word_spans(before_cut(text), spans) if spans else text
        rows.append(
            (deduped_text, num_words, sum(end - start for start, end in spans), spans)
        )
    schema = pa.schema(
        {
            "text": pa.binary(),
            "n_words": pa.int64(),
            "n_removed": pa.int64(),
            "repeats": _REPEATS_TYPE,
        }
    )
    return pa.table(list(zip(*rows)), schema=schema).add_column(0, "row", docs["row"])


def _merge_match_spans(matches: np.ndarray, words: int) -> list[tuple[int, int]]:
    start_counts = np.bincount(matches["start"], minlength=words + 1)
    end_counts = np.bincount(matches["start"] + matches["words"], minlength=words + 1)
    boundaries = np.flatnonzero(
        np.diff(np.cumsum(start_counts - end_counts) > 0, prepend=False)
    ).tolist()
    return list(zip(boundaries[::2], boundaries[1::2]))


def _remove_word_spans(text: bytes, repeats: list[tuple[int, int]]) -> bytes:
    """Remove word spans and their trailing whitespace. If a span ends the text, also strip the whitespace before it."""
    data = np.frombuffer(text, np.uint8)
    is_in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    word_starts = np.append(
        np.flatnonzero(np.diff(is_in_word, prepend=False))[::2], len(text)
    )
    boundaries = [0, *word_starts[np.ravel(repeats)].tolist(), len(text)]
    remaining_text = b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return remaining_text.rstrip() if boundaries[-2] == len(text) else remaining_text


def _extract_documents(docs: pa.Table) -> list[tuple[int, bytes]]:
    return [
        (doc_id, text or b"")
        for doc_id, text in zip(docs["doc"].to_pylist(), as_bytes(docs["text"]))
    ]


def _index_documents(
    documents: list[tuple[int, bytes]],
) -> dict[tuple[int, bytes], int]:
    """Assign each distinct document in a bucket an index that is independent of input order."""
    return {document: index for index, document in enumerate(sorted(set(documents)))}


def _ranks(keys: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return each key's zero-based row number among equal keys. `order` must be a permutation that sorts `keys`."""
    offsets = run_offsets(keys[order])
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(keys)) - np.repeat(offsets[:-1], np.diff(offsets))
    return ranks


def _build_records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    records = np.empty(len(fields[dtype.names[0]]), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def _addressed_dtype(record_dtype: np.dtype) -> np.dtype:
    return np.dtype([("address", "<i4"), ("record", record_dtype)])


def _pack_messages(
    kind: int, addresses: np.ndarray, records: np.ndarray
) -> pa.RecordBatch:
    order = np.argsort(addresses, kind="stable")
    offsets = run_offsets(addresses[order])
    bucket_ids = addresses[order[offsets[:-1]]].astype(np.int32)
    kinds = np.full(len(bucket_ids), kind, np.int8)
    return pa.record_batch(
        {
            "kind": kinds,
            "address": bucket_ids,
            "records": binary_array(records[order], offsets),
        }
    )


def _unpack_messages(messages: pa.Table, dtype: np.dtype) -> np.ndarray:
    return flatten_bytes(messages["records"])[0].view(dtype)


def _next_prime(minimum: int) -> int:
    """Return the smallest prime >= `minimum`. A prime modulus avoids skew when ids have a regular stride."""
    return next(
        n
        for n in count(max(minimum, 2))
        if all(n % d for d in range(2, math.isqrt(n) + 1))
    )
