"""Operators that prepare text corpora for training language models.

================================  ==============================================================
:mod:`~.language_id`              nearest TF-IDF centroid, with distance-based rejection
:mod:`~.language_model`           log-bilinear model trained by noise-contrastive estimation
:mod:`~.url_filter`               allow/block rules, propagated via redirects and canonical links
:mod:`~.secret_scan`              credential pattern matching and structural key validation
:mod:`~.simhash`                  near-duplicate texts, using a grid join on segment bit counts
:mod:`~.embedding_dedup`          near-duplicate vectors, using learned binary codes
:mod:`~.paragraph_sketch`         invertible fingerprints that identify changed paragraphs
:mod:`~.merge_dropout`            SentencePiece encoding with seeded dropout, and decoding
:mod:`~.token_files`              token ids in seekable Zstandard files
:mod:`~.packing`                  minimum-slack packing of training sequences
:mod:`~.collocations`             frequent phrases, mined per shard and then counted exactly
:mod:`~.hard_negatives`           training triplet mining with distance-range trees
:mod:`~.decontamination`          benchmark overlap detection with a positional inverted index
================================  ==============================================================

:mod:`~.jobs` applies them to a directory of tables. Nothing outside this package depends on it.
"""

from importlib.resources import files


def equivalent_sql(name: str) -> str:
    """Return the DuckDB SQL that reproduces all or part of a job's result from the input tables."""
    return files(__name__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
