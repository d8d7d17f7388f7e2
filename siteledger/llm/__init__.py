"""Operators that prepare a text corpus for training a language model.

| Step        | Modules                                                                        |
| ----------- | ------------------------------------------------------------------------------ |
| Filter      | `quality`, with `heuristics` and `label_model`                                 |
| Deduplicate | `jaccard` and `embeddings`, with `buckets`; `repeats`; `fingerprints`          |
| Normalise   | `spellings`, with `edit_scan`                                                  |
| Redact      | `secrets`, with `guess_cost`                                                   |
| Format      | `chat`, with `chat_grammar`                                                    |
| Mine pairs  | `hard_negatives`, with `vector_blocks` and `hilbert`                           |
| Tokenize    | `tokens`, `byte_bpe`                                                           |
| Pack, shard | `packing`, `sharding`, `token_files` with `seekable`                           |

`queries` applies each operator to a data directory. Nothing else in the library depends on this package.
"""
