"""Format chat turns as training texts with a loss mask, validated by round-trip parsing (see `chat_grammar`)."""

import hashlib
from collections.abc import Collection, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    floor,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from siteledger.functions import ColumnOrName
from siteledger.llm.batches import make_batch_udf, limit_arrow_batches, sanitize_text
from siteledger.llm.chat_grammar import ChatTemplate, Turn
from siteledger.operators.ordering import with_running_total
from siteledger.operators.skew import lookup_join
from siteledger.session import materialize_sized

# Conversations above this size, far beyond any model's context window, are formatted in parts.
PART_BYTES = 2**23
_TURN_OVERHEAD_BYTES = 32

_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_FORMATTED_TYPE = pa.struct(
    {
        "text": pa.string(),
        "loss_spans": _SPANS_TYPE,
        "n_turns": pa.int64(),
        "n_escapes": pa.int64(),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string()}
    | {
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_DIGESTS_PER_BATCH = 10_000


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Collection[str] = ("assistant",),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Render the `role` and `text` of each `conv_id`'s rows as a single `text`, ordered by `turn`.

    `loss_spans` holds the end-exclusive code point offsets of the texts from `trained_roles`. `n_turns` and
    `n_escapes` count the turns and escaped characters. A conversation larger than `part_bytes` is split at turn
    boundaries into rows of about that size, which are rendered by separate tasks. These rows have `is_whole` set to
    false, and concatenating their texts in `part` order gives the full conversation. A single turn is never split.

    A null role or text is treated as empty. Null turns sort last, and ties are broken by role and text; duplicate rows
    are kept. Rows with a null id form one conversation. Other columns are ignored. Empty input gives empty output.
    """
    text_cols = (sanitize_text(name).alias(name) for name in Turn._fields)
    parts = _with_parts(
        turns.select(
            "conv_id", isnull("turn").alias("is_unplaced"), "turn", *text_cols
        ),
        part_bytes,
    )
    sorted_turns = sort_array(
        collect_list(struct("is_unplaced", "turn", *Turn._fields))
    ).alias("turns")
    render = partial(_render, template=template, trained_roles=frozenset(trained_roles))
    formatted = make_batch_udf(render, from_arrow_type(_FORMATTED_TYPE).simpleString())(
        "turns"
    )
    group_cols = ("conv_id", "part", "is_whole")
    return (
        parts.groupBy(*group_cols)
        .agg(sorted_turns)
        .select(*group_cols, inline(array(formatted)))
    )


def parse_turns(text: ColumnOrName, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text into each turn's `role` and `text`. Null returns an empty array; malformed text raises."""

    def parse(texts: pa.Array) -> pa.Array:
        return pa.array(
            [template.parse(formatted) for formatted in texts.to_pylist()], _TURNS_TYPE
        )

    return make_batch_udf(parse, from_arrow_type(_TURNS_TYPE).simpleString())(
        sanitize_text(text)
    )


def conversation_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and hashes for each formatted conversation, using only the text and loss mask a trainer sees.

    `n_turns` and `turns_sha256` cover each parsed role and text, each followed by a newline. `loss_chars` and
    `loss_sha256` cover the unescaped text in the loss spans. `formatted_chars` is the total length. Hashing is
    sequential, so the parts of a split conversation are streamed in order through a single task.
    """
    limit_arrow_batches(formatted.sparkSession)
    df = formatted.select(
        col("conv_id").cast("long"), "part", "is_whole", "text", "loss_spans"
    )
    split_df = (
        df.where(~col("is_whole"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    compute_digests = partial(_digest_batches, template=template)
    schema = from_arrow_schema(_DIGEST_SCHEMA)
    return (
        df.where("is_whole")
        .mapInArrow(compute_digests, schema)
        .union(split_df.mapInArrow(compute_digests, schema))
    )


def _with_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    turn_bytes = (
        octet_length("text").cast("long") + octet_length("role") + _TURN_OVERHEAD_BYTES
    )
    # Wrap the id in a struct, which is never null, to get a null-safe join key.
    keyed_df = turns.withColumn("key", struct("conv_id"))
    sizes_df = keyed_df.groupBy("key").agg(F.sum(turn_bytes).alias("bytes"))
    oversized_keys = materialize_sized(
        sizes_df.where(col("bytes") > part_bytes).select("key")
    )
    unsplit_cols = {"part": lit(0).cast("long"), "is_whole": lit(True)}
    if oversized_keys.isEmpty():
        return turns.withColumns(unsplit_cols)
    unsplit_df, oversized_df = (
        lookup_join(keyed_df, oversized_keys, ["key"], how)
        for how in ("left_anti", "left_semi")
    )
    indexed_df = materialize_sized(
        oversized_df.withColumn("row", monotonically_increasing_id())
    )
    cumulative_df = with_running_total(
        indexed_df,
        ["key"],
        ["is_unplaced", "turn", *Turn._fields, "row"],
        turn_bytes,
        "through",
    )
    split_df = cumulative_df.withColumns(
        {
            "part": floor((col("through") - turn_bytes) / part_bytes),
            "is_whole": lit(False),
        }
    )
    return unsplit_df.withColumns(unsplit_cols).unionByName(
        split_df.drop("row", "through")
    )


def _render(
    conversations: pa.Array, template: ChatTemplate, trained_roles: frozenset[str]
) -> pa.Array:
    formatted = []
    for rows in conversations.to_pylist():
        turns = [Turn(row["role"], row["text"]) for row in rows]
        text, spans, n_escapes = template.render(turns)
        loss_spans = [
            span for turn, span in zip(turns, spans) if turn.role in trained_roles
        ]
        formatted.append((text, loss_spans, len(turns), n_escapes))
    return pa.array(formatted, _FORMATTED_TYPE)


def _digest_batches(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    digests = (
        _digest_parts(conv_id, parts, template)
        for conv_id, parts in groupby(rows, itemgetter("conv_id"))
    )
    while digest_batch := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(digest_batch, _DIGEST_SCHEMA)


def _digest_parts(
    conv_id: int | None, parts: Iterator[dict], template: ChatTemplate
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for part in parts:
        text = part["text"]
        turns = template.parse(text)
        loss_text = "".join(
            template.unescape(text[span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        turns_hash.update(
            "".join(f"{role}\n{content}\n" for role, content in turns).encode()
        )
        loss_hash.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(text)
    values = (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(_DIGEST_SCHEMA.names, values))
