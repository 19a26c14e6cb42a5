"""Operators that turn a raw text corpus into training data for language models.

| Module | Purpose |
| --- | --- |
| `main_text` | Extracts the main content from a web page |
| `toxicity` | Scores text toxicity with calibrated gradient-boosted trees |
| `language_id` | Identifies the language of a text with a byte-level recurrent network |
| `jaccard_join` | Runs an exact Jaccard similarity join on documents' word shingles |
| `decontamination` | Detects exact and near-duplicate copies of benchmark items |
| `neighbours` | Finds nearest-neighbour embeddings with cross-polytope LSH |
| `token_counts` | Counts byte-level BPE tokens |
| `sentence_pieces` | Encodes and decodes with a SentencePiece model |
| `token_store` | Stores token ids for random access |
| `sharding` | Splits a table into shards of bounded size |

`queries` applies each operator to a folder of tables. Nothing else in the library depends on this
package.
"""
