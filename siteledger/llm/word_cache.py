"""Cache token ids per distinct word. Most words in a corpus are repeats, so few need to be tokenized."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Every batch scans the whole cache, so caching rare words costs more than it saves.
MOST_CACHE_BYTES = 16 * 2**20

_WORDS_PER_CALL = 1_000
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())


class WordCache:
    """A memory-bounded cache of the token ids that `encode_words` returns for each word."""

    def __init__(
        self, encode_words: Callable[[list[str]], Sequence[Sequence[int]]]
    ) -> None:
        self._encode_words = encode_words
        self._known = pa.table(
            {"word": pa.array([], pa.string()), "ids": pa.array([], _TOKEN_IDS_TYPE)}
        )

    def encode(
        self, words: pa.Array, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `words`, and `text_offsets` converted from word to token offsets."""
        dict_encoded = words.dictionary_encode()
        distinct = dict_encoded.dictionary
        indices = pc.index_in(self._known["word"], distinct)
        hit_indices = indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct)), hit_indices)
        new_entries = self._encoded(distinct.take(miss_indices))

        id_lists = pa.concat_tables(
            [self._known.filter(indices.is_valid()), new_entries]
        )["ids"].combine_chunks()
        ids = id_lists.take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        ).take(dict_encoded.indices)
        self._remember(new_entries)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets]

    def _encoded(self, words: pa.Array) -> pa.Table:
        texts = words.to_numpy(zero_copy_only=False).tolist()
        chunks = (
            texts[start : start + _WORDS_PER_CALL]
            for start in range(0, len(texts), _WORDS_PER_CALL)
        )
        ids = [pa.array(self._encode_words(chunk), _TOKEN_IDS_TYPE) for chunk in chunks]
        return pa.table(
            {
                "word": words,
                "ids": pa.chunked_array(ids, _TOKEN_IDS_TYPE).combine_chunks(),
            }
        )

    def _remember(self, new_entries: pa.Table) -> None:
        """Add entries to the cache. When it is full, evict the newer half, since frequent words tend to appear early."""
        batches = self._known.to_batches() + new_entries.to_batches()
        while sum(batch.nbytes for batch in batches) > MOST_CACHE_BYTES:
            del batches[len(batches) // 2 :]
        self._known = pa.Table.from_batches(batches, self._known.schema)
